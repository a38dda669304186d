SELECT rate_date, rate FROM fx_rates WHERE isfinite(rate)
