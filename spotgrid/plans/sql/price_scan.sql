SELECT DISTINCT zone, ts, price FROM grid_align WHERE price IS NOT NULL
