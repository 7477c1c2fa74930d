"""Key columns for each table grain.

The most selective column comes first because Spark sorts on a prefix of the leading key.
"""

MONTH = "pool_cut_off_date"
REPORT_DATE = "report_date"

TRANCHE_KEY = ("loan_identifier", "portfolio")
TRANCHE_MONTH_KEY = ("loan_identifier", MONTH, "portfolio")
BORROWER_KEY = ("borrower_identifier", "portfolio")
BORROWER_MONTH_KEY = ("borrower_identifier", MONTH, "portfolio")
