SELECT request_id, token, code FROM zone_tokens WHERE code IS NOT NULL
