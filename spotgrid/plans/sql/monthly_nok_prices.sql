WITH means AS (
    SELECT zone, month_start, count(*) AS slots,
           avg(price) AS mean_eur_mwh, avg(price * rate / 1000) AS mean_nok_kwh
    FROM quarter_hours ASOF LEFT JOIN kept_rates ON delivery_date >= rate_date
    GROUP BY ALL
)
SELECT means.*, means.mean_nok_kwh - earlier.mean_nok_kwh AS nok_change
FROM means LEFT JOIN means earlier
    ON means.zone = earlier.zone AND means.month_start = earlier.month_start + INTERVAL 1 MONTH
