SELECT ticker, effective_at AS valid_from,
    lead(effective_at) OVER (PARTITION BY ticker ORDER BY effective_at) AS valid_to,
    company_name, change_id, valid_to IS NULL AS is_current
FROM remaining_changes
QUALIFY listed
