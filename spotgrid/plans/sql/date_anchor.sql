SELECT request_id, bound, reference, anchor AS resolved_date
FROM date_references
WHERE anchor IS NOT NULL
