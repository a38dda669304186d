SELECT fx_ffill.* FROM fx_ffill JOIN price_calls USING (call_id) WHERE rate_date >= start_date
