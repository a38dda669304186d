SELECT request_id, token FROM zone_tokens
