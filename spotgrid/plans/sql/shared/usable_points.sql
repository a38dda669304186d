SELECT * FROM dated_points WHERE on_grid AND priced
