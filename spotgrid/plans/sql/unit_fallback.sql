SELECT call_id, if(convert_to_nok, 'NOK/kWh', 'EUR/MWh') AS asked_unit,
       coalesce(unit, 'EUR/MWh') AS unit
FROM price_calls LEFT JOIN fx_seed_lookback USING (call_id)
WHERE start_date < end_date
