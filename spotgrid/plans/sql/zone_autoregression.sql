-- Two simple regressions give the multiple one: the week's weight is the slope on what the day
-- leaves unexplained of the week.
WITH samples AS (
    SELECT hourly.zone, hourly.price, day_ago.price AS x, week_ago.price AS z
    FROM hourly_prices hourly
    JOIN hourly_prices day_ago
        ON day_ago.zone = hourly.zone AND day_ago.ts = hourly.ts - INTERVAL 24 HOUR
    JOIN hourly_prices week_ago
        ON week_ago.zone = hourly.zone AND week_ago.ts = hourly.ts - INTERVAL 168 HOUR
), lags AS (
    SELECT zone, regr_slope(z, x) AS slope
    FROM samples
    GROUP BY zone
    HAVING min(x) < max(x) AND min(z) < max(z) AND regr_r2(z, x) <= 0.999999
), weights AS (
    SELECT zone, regr_slope(price, z - slope * x) AS week_weight,
           regr_slope(price, x) - week_weight * slope AS day_weight,
           avg(price) - day_weight * avg(x) - week_weight * avg(z) AS intercept
    FROM samples JOIN lags USING (zone)
    GROUP BY zone, slope
)
SELECT zone, count(*) AS samples, intercept, day_weight, week_weight,
       sqrt(avg(pow(price - intercept - day_weight * x - week_weight * z, 2))) AS rmse
FROM samples LEFT JOIN weights USING (zone)
GROUP BY ALL
HAVING count(*) >= 48
