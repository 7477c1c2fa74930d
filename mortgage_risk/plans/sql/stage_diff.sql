SELECT report_date, portfolio, loan_identifier, o.borrower_identifier, legal_entity,
    o.stage AS old_stage, n.stage AS new_stage, stage_reason, o.ead,
    o.ecl AS old_ecl, n.ecl AS new_ecl
FROM regulatory_feed o JOIN revised_provision_run n USING (report_date, portfolio, loan_identifier)
WHERE o.stage <> n.stage
