SELECT request_id, bound, reference, resolved_date
FROM date_references
WHERE unit IN ('M', 'Y') AND resolved_date IS NOT NULL
