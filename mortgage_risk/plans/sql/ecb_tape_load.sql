WITH latest AS (
    FROM ecb_accepted_rows
    QUALIFY row_number() OVER (
        PARTITION BY pool_cut_off_date, loan_identifier ORDER BY etl_row DESC) = 1
), lettered AS (
    SELECT * REPLACE (
        if(regexp_matches(original_balance, '[A-Za-z]'), '0', original_balance) AS original_balance,
        if(regexp_matches(current_balance, '[A-Za-z]'), '0', current_balance) AS current_balance)
    FROM latest
), typed AS (
    SELECT
        pool_cut_off_date,
        nullif(regexp_replace(COLUMNS([
            'loan_identifier', 'borrower_identifier', 'pool_identifier', 'property_identifier',
            'geographic_region_list']), '^ND(,[1-6])?$', ''), ''),
        try_cast(regexp_extract(COLUMNS([
            'borrowers_employment_status', 'purpose', 'repayment_method', 'payment_type',
            'type_of_guarantee_provider', 'property_type', 'account_status', 'loan_term',
            'interest_rate_reset_interval', 'construction_year', 'number_months_in_arrears']),
            '^ *(-?\d{1,9})(\.0+)? *$', 1) AS INT),
        try_cast(regexp_extract(COLUMNS([
            'primary_income', 'secondary_income', 'original_balance', 'current_balance',
            'retained_amount', 'payment_due', 'debt_to_income', 'current_interest_rate',
            'original_loan_to_value', 'valuation_amount', 'current_loan_to_value',
            'current_valuation_amount', 'debt_service_coverage_ratio', 'arrears_balance']),
            '^ *(-?\d{1,15}(\.\d+)?) *$', 1) AS DOUBLE),
        try_cast(regexp_extract(COLUMNS([
            'loan_origination_date', 'date_of_loan_maturity', 'interest_revision_date_1',
            'date_last_current']), '^ *((19|2\d)\d\d-\d\d) *$', 1) || '-01' AS DATE),
        try_cast(regexp_extract(date_last_in_arrears, '^ *((19|2\d)\d\d-\d\d-\d\d) *$', 1) AS DATE)
            AS date_last_in_arrears
    FROM lettered
)
SELECT
    pool_cut_off_date, loan_identifier, borrower_identifier,
    * EXCLUDE (pool_cut_off_date, loan_identifier, borrower_identifier) REPLACE (
        last_day(date_last_current) AS date_last_current,
        if(arrears_balance <= 5, NULL, number_months_in_arrears) AS number_months_in_arrears)
FROM typed
WHERE current_balance > 0 OR retained_amount > 0
