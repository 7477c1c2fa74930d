SELECT
    pool_cut_off_date, loan_identifier,
    arg_max(COLUMNS([
        'borrower_identifier', 'reason', 'forbearance_date', 'forbearance_flag',
        'forborne_exposure']), (changed_at, change_id)),
    count(DISTINCT change_id) AS changes, max(changed_at) AS last_changed_at
FROM forbearance_changes
WHERE pool_cut_off_date IS NOT NULL AND loan_identifier IS NOT NULL
GROUP BY ALL
