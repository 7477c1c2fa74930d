"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame."""

from mortgage_risk.plans.analytics import (
    approx_borrower_counts,
    connected_borrowers,
    learned_arrears_model,
    learned_energy_label,
    learned_macro_pd_factor,
    pd_backtest,
    roll_rate_projection,
)
from mortgage_risk.plans.audits import (
    arrears_bucket_history,
    arrears_by_energy_label,
    audit_loan_history,
    default_lookback,
    export_loan_dossiers,
    loan_dossier,
    new_defaults,
    new_originations,
    purchase_pool_summary,
    tape_sample,
)
from mortgage_risk.plans.editions import (
    store_editions,
    stored_table,
    superseded_folders,
    table_folders,
)
from mortgage_risk.plans.landing import (
    read_insurance_sheets,
    read_source_lines,
    tape_delivery_landing,
)
from mortgage_risk.plans.loads import (
    ecb_tape_load,
    esma_assemble,
    esma_migration_load,
    esma_tape_load,
    forbearance_candidates,
    forbearance_register_merge,
    insurance_register_load,
    macro_input_load,
    source_file_catalog,
    source_file_load,
    stored_extract,
)
from mortgage_risk.plans.model import (
    active_exposures,
    affordability,
    arrears_list_a,
    arrears_list_b,
    arrears_probation,
    borrower_leverage,
    energy_labels,
    foreclosure_frequency,
    loss_given_default,
    macro_factors,
    macro_series_fill,
    model_input_gaps,
    past_due_status,
    probability_of_default,
    risk_bands,
    scenario_model_variants,
    scenario_risk,
)
from mortgage_risk.plans.monthly import (
    close_tie_out,
    monthly_report_pack,
    report_months,
    sign_off_months,
    tie_out_months,
)
from mortgage_risk.plans.outbox import dispatch_feed
from mortgage_risk.plans.policy import (
    bridge_flag_check,
    bridge_ltv_control,
    bullet_ltv_control,
    cardinality_control,
    code_domain_control,
    collateral_country_control,
    consumer_share_control,
    first_valuation_control,
    interest_only_control,
    loss_on_sale_control,
    nationality_control,
    negative_balance_control,
    policy_control_run,
    valuation_report_control,
    valuation_type_control,
)
from mortgage_risk.plans.provisions import (
    ecl_movement,
    ecl_single_scenario,
    ecl_term_structure,
    esma_cutover_run,
    expected_credit_loss,
    finance_feed,
    ifrs9_staging,
    initial_recognition,
    loan_tape_export,
    provision_drivers,
    regulatory_feed,
    write_off_utilisation,
)
from mortgage_risk.plans.reconciliation import (
    balance_breaks,
    credit_register_notices,
    deposit_allocation,
    feed_comparison,
    key_coverage,
    key_discrepancies,
    latest_loan_view,
    missing_records,
    new_applications_report,
    source_arrears_status,
    source_reconciliation,
    tape_from_sources,
)
from mortgage_risk.plans.reporting import (
    approx_ltv_quantiles,
    arrears_stats,
    bridge_and_undrawn,
    control_totals,
    ecl_by_stage,
    ecl_coverage,
    exposure_by_risk_class,
    key_risk_indicators,
    largest_borrowers,
    loan_to_income,
    macro_alerts,
    pool_totals,
    portfolio_returns,
    portfolio_stats,
    stage_migration,
    volume_development,
)
from mortgage_risk.plans.revision import (
    add_revised_month,
    ifrs9_staging_revised,
    insurance_stage_impact,
    register_flags_asof,
    regulatory_submission,
    revised_monthly_close,
    revised_provision_run,
    stage_diff,
    stage_reason_summary,
    submit_regulatory_feed,
)

__all__ = [
    "active_exposures",
    "add_revised_month",
    "affordability",
    "approx_borrower_counts",
    "approx_ltv_quantiles",
    "arrears_bucket_history",
    "arrears_by_energy_label",
    "arrears_list_a",
    "arrears_list_b",
    "arrears_probation",
    "arrears_stats",
    "audit_loan_history",
    "balance_breaks",
    "borrower_leverage",
    "bridge_and_undrawn",
    "bridge_flag_check",
    "bridge_ltv_control",
    "bullet_ltv_control",
    "cardinality_control",
    "close_tie_out",
    "code_domain_control",
    "collateral_country_control",
    "connected_borrowers",
    "consumer_share_control",
    "control_totals",
    "credit_register_notices",
    "default_lookback",
    "deposit_allocation",
    "dispatch_feed",
    "ecb_tape_load",
    "ecl_by_stage",
    "ecl_coverage",
    "ecl_movement",
    "ecl_single_scenario",
    "ecl_term_structure",
    "energy_labels",
    "esma_assemble",
    "esma_cutover_run",
    "esma_migration_load",
    "esma_tape_load",
    "expected_credit_loss",
    "export_loan_dossiers",
    "exposure_by_risk_class",
    "feed_comparison",
    "finance_feed",
    "first_valuation_control",
    "forbearance_candidates",
    "forbearance_register_merge",
    "foreclosure_frequency",
    "ifrs9_staging",
    "ifrs9_staging_revised",
    "initial_recognition",
    "insurance_register_load",
    "insurance_stage_impact",
    "interest_only_control",
    "key_coverage",
    "key_discrepancies",
    "key_risk_indicators",
    "largest_borrowers",
    "latest_loan_view",
    "learned_arrears_model",
    "learned_energy_label",
    "learned_macro_pd_factor",
    "loan_dossier",
    "loan_tape_export",
    "loan_to_income",
    "loss_given_default",
    "loss_on_sale_control",
    "macro_alerts",
    "macro_factors",
    "macro_input_load",
    "macro_series_fill",
    "missing_records",
    "model_input_gaps",
    "monthly_report_pack",
    "nationality_control",
    "negative_balance_control",
    "new_applications_report",
    "new_defaults",
    "new_originations",
    "past_due_status",
    "pd_backtest",
    "policy_control_run",
    "pool_totals",
    "portfolio_returns",
    "portfolio_stats",
    "probability_of_default",
    "provision_drivers",
    "purchase_pool_summary",
    "read_insurance_sheets",
    "read_source_lines",
    "register_flags_asof",
    "regulatory_feed",
    "regulatory_submission",
    "report_months",
    "revised_monthly_close",
    "revised_provision_run",
    "risk_bands",
    "roll_rate_projection",
    "scenario_model_variants",
    "scenario_risk",
    "sign_off_months",
    "source_arrears_status",
    "source_file_catalog",
    "source_file_load",
    "source_reconciliation",
    "stage_diff",
    "stage_migration",
    "stage_reason_summary",
    "store_editions",
    "stored_extract",
    "stored_table",
    "submit_regulatory_feed",
    "superseded_folders",
    "table_folders",
    "tape_delivery_landing",
    "tape_from_sources",
    "tape_sample",
    "tie_out_months",
    "valuation_report_control",
    "valuation_type_control",
    "volume_development",
    "write_off_utilisation",
]
