SELECT call_id, anchor_date, max(rate_date) AS seed_date, arg_max(rate, rate_date) AS seed_rate,
       coalesce(anchor_date - seed_date + 1, 4)::INTEGER AS probes,
       if(seed_date IS NULL, 'EUR/MWh', 'NOK/kWh') AS unit
FROM weekend_rollback LEFT JOIN kept_rates ON rate_date BETWEEN anchor_date - 3 AND anchor_date
GROUP BY call_id, anchor_date
