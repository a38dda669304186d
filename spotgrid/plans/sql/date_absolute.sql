SELECT request_id, bound, reference, resolved_date FROM date_references WHERE stated = resolved_date
