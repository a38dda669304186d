SELECT rate_date, service.rate AS service_rate, kept.rate AS table_rate,
       (SELECT count(DISTINCT rate) FROM sdmx_decode WHERE rate_date = service.rate_date)
           AS versions,
       CASE WHEN kept.rate IS NULL THEN 'only_service'
            WHEN service.rate IS NULL THEN 'only_table'
            WHEN abs(service.rate - kept.rate) < 0.00005 THEN 'equal'
            ELSE 'different' END AS verdict
FROM fx_store_upsert service FULL JOIN kept_rates kept USING (rate_date)
