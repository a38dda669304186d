SELECT zone, grain, date_trunc(grain, delivery_date)::DATE AS period_start, count(*) AS slots,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH', 'YEAR']) AS grain FROM quarter_hours)
GROUP BY ALL
