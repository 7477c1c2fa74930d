"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

ECB_TEXT_FIELDS = (
    "loan_identifier",
    "borrower_identifier",
    "pool_identifier",
    "property_identifier",
    "geographic_region_list",
)
ECB_INTEGER_FIELDS = (
    "borrowers_employment_status",
    "purpose",
    "repayment_method",
    "payment_type",
    "type_of_guarantee_provider",
    "property_type",
    "account_status",
    "loan_term",
    "interest_rate_reset_interval",
    "construction_year",
    "number_months_in_arrears",
)
ECB_NUMERIC_FIELDS = (
    "primary_income",
    "secondary_income",
    "original_balance",
    "current_balance",
    "retained_amount",
    "payment_due",
    "debt_to_income",
    "current_interest_rate",
    "original_loan_to_value",
    "valuation_amount",
    "current_loan_to_value",
    "current_valuation_amount",
    "debt_service_coverage_ratio",
    "arrears_balance",
)
ECB_YEAR_MONTH_FIELDS = (
    "loan_origination_date",
    "date_of_loan_maturity",
    "interest_revision_date_1",
    "date_last_current",
)
ECB_DATE_FIELDS = ("date_last_in_arrears",)

ESMA_LOAN_CODES = (
    "borrowers_employment_status",
    "purpose",
    "payment_type",
    "principal_payment_frequency",
    "interest_rate_type",
    "account_status",
)
ESMA_LOAN_FIELDS = (
    "borrower_identifier",
    *ESMA_LOAN_CODES,
    "loan_term",
    "interest_rate_reset_interval",
    "number_months_in_arrears",
    "primary_income",
    "secondary_income",
    "original_balance",
    "current_balance",
    "deposit_amount",
    "payment_due",
    "debt_to_income",
    "current_interest_rate",
    "current_interest_rate_margin",
    "arrears_balance",
    "loss_on_sale",
    "pool_additional_date",
    "loan_origination_date",
    "date_of_loan_maturity",
    "interest_revision_date_1",
)
ESMA_COLLATERAL_CODES = (
    "occupancy_type",
    "property_type",
    "original_valuation_type",
    "current_valuation_type",
    "type_of_guarantee_provider",
)
ESMA_COLLATERAL_FIELDS = (
    *ESMA_COLLATERAL_CODES,
    "original_loan_to_value",
    "valuation_amount",
    "current_loan_to_value",
    "current_valuation_amount",
    "valuation_date",
)


def _raw_tape_schema(*fields: str) -> str:
    """Build a DDL schema: the ETL row number and load timestamp, then ``fields`` as strings."""
    return "etl_row BIGINT, etl_updated TIMESTAMP_NTZ, " + ", ".join(
        f"{f} STRING" for f in fields
    )


SCHEMAS = {
    "ecb_tape": _raw_tape_schema(
        "pool_cut_off_date",
        *ECB_TEXT_FIELDS,
        *ECB_INTEGER_FIELDS,
        *ECB_NUMERIC_FIELDS,
        *ECB_YEAR_MONTH_FIELDS,
        *ECB_DATE_FIELDS,
    ),
    "esma_loans": _raw_tape_schema(
        "etl_source_file", "loan_identifier", *ESMA_LOAN_FIELDS
    ),
    "esma_collateral": _raw_tape_schema(
        "etl_source_file",
        "loan_identifier",
        "property_identifier",
        *ESMA_COLLATERAL_FIELDS,
    ),
    "bo_loans": """
        nr_lnng BIGINT, etl_updated TIMESTAMP_NTZ, nr_klnt BIGINT, bedr_cnsmptf DECIMAL(18,2),
        arrears ARRAY<STRUCT<
            per_bkng_ing_achtrstnd: DATE, kd_catgor_debtr_oms: STRING,
            sldo_achtrstnd: DECIMAL(18,2), wrde_aantl_mnd_achtr: INT>>,
        deposits ARRAY<STRUCT<kd_dept_oms: STRING, bedr_dept: DECIMAL(18,2)>>,
        collaterals ARRAY<STRUCT<
            vlgnr_ondrpnd: BIGINT, bedr_vov: DECIMAL(18,2), kd_srt_tax_oms: STRING>>,
        notices ARRAY<STRUCT<
            notification_id: BIGINT, dtm_start: DATE, dtm_end: DATE, bkr_code_1: STRING>>
    """,
    "bo_tranches": """
        nr_lnng BIGINT, nr_lnngdl BIGINT, etl_updated TIMESTAMP_NTZ, dtm_ing_lnngdl DATE,
        dtm_eind_lnngdl DATE, lptd_lnngdl INT, bedr_hfdsm_lnngdl DECIMAL(18,2),
        kd_aflswze_oms STRING, aantl_mnd_rntevst INT, kd_gar STRING,
        bedr_schldrst_lnngdl DECIMAL(18,2),
        pools ARRAY<STRUCT<nr_pool: INT, per_bkng_eind_pool: DATE>>,
        schedules ARRAY<STRUCT<bedr_trmn: DECIMAL(18,2), dtm_eind_trmn: DATE>>,
        rates ARRAY<STRUCT<
            perc_akternte: DECIMAL(18,2), dtm_ing_akternte: DATE, dtm_rnte_herzn: DATE>>
    """,
    "mo_applications": """
        loannumber BIGINT, applicationindexnumber INT, etl_updated TIMESTAMP_NTZ,
        applicationdate STRING, applicationtype STRING, purpose STRING, isemployee STRING,
        loantomarketvalue DECIMAL(18,2), testincomes ARRAY<DECIMAL(18,2)>,
        searchkeys ARRAY<STRING>, appliedmarketvalue_total DECIMAL(18,2),
        tranches ARRAY<STRUCT<
            originalloanpartnumber: BIGINT, remainingdebtamount_cal: DECIMAL(18,2),
            creditamount: STRING, origin: STRING, purpose: STRING, startdateloanpart: STRING>>,
        statuses ARRAY<STRUCT<number: INT, internal: STRING, changedate: STRING>>
    """,
    "mo_collateral": """
        loannumber BIGINT, applicationindexnumber INT, collateralindexnumber BIGINT,
        etl_updated TIMESTAMP_NTZ, marketvalue DECIMAL(18,2), ismaincollateral STRING,
        typeofrealestate STRING, constructionyear INT, energylabel STRING,
        appliedmarketvalue DECIMAL(18,2), collateralstatus STRING,
        isavailablevaluationreport STRING, constructionplan STRING, constructionsite STRING,
        buildtype STRING, country STRING
    """,
    "source_lines": "file_path STRING, line_no INT, raw_line BINARY",
    "insurance_sheets": """
        row_id BIGINT, sheet_name STRING, headers ARRAY<STRING>, cells ARRAY<STRING>
    """,
    "forbearance_changes": """
        change_id BIGINT, changed_at TIMESTAMP_NTZ, pool_cut_off_date DATE,
        loan_identifier STRING, borrower_identifier STRING, reason STRING,
        forbearance_date STRING, forbearance_flag STRING, forborne_exposure DECIMAL(18,2)
    """,
    "macro_scenarios": """
        tnc_country STRING, scenario_date DATE, reference_date DATE,
        real_gdp_growth_rate_hist_q DOUBLE, inflation_rate_hist_q DOUBLE,
        unemployment_rate_hist_q DOUBLE, unemployment_rate_hist_m DOUBLE,
        nominal_rhpi_hist_q DOUBLE, mortgage_interest_rate_hist_m DOUBLE,
        real_gdp_growth_rate_fcst_q DOUBLE, real_gdp_growth_rate_fcst_q_scen_down DOUBLE,
        real_gdp_growth_rate_fcst_q_scen_neu DOUBLE, real_gdp_growth_rate_fcst_q_scen_up DOUBLE
    """,
    "model_parameters": """
        parameter_set STRING, key1 STRING, key2 STRING, num_value DOUBLE, text_value STRING
    """,
}
