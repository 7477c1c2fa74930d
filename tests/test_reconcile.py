"""Tests for source-system views and their tape reconciliation, using hand-calculated cases."""

from __future__ import annotations

from datetime import date

from mortgage_risk.operators import esma, source_systems
from tests.compare import assert_rows_equal
from tests.tables import make_df

MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 30)
JULY = date(2026, 7, 31)
TRANCHE = {
    "nr_lnng": 7,
    "nr_lnngdl": 101,
    "bedr_hfdsm_lnngdl": 1000,
    "pools": [(471, None), (472, MAY)],
    "schedules": [(900, date(2049, 12, 31)), (500, date(2050, 1, 1))],
    "rates": [(4, JUNE, JULY), (3, MAY, JUNE)],
}
LOAN = {
    "nr_lnng": 7,
    "arrears": [(MAY, "b", 30, 1), (JUNE, "B", 20, 2)],
    "deposits": [("build", 10), ("green", 5)],
    "collaterals": [(2, 200, None), (1, 900, None)],
    "notices": [(1, MAY, None, "A")],
}
APPLICATIONS = [
    {"loannumber": 7, "applicationindexnumber": 1, "testincomes": [40, 50]},
    {
        "loannumber": 7,
        "applicationindexnumber": 2,
        "appliedmarketvalue_total": 400,
        "searchkeys": ["none", "x 1234AB 5"],
        "tranches": [
            (101, 200, None, "Existing", "Buy", None),
            (101, 999, None, "Deactivated", "Other", None),
            (101, 999, None, None, "Other", None),
        ],
    },
]


def sources(spark):
    return (
        make_df(spark, "bo_tranches", [TRANCHE, TRANCHE, (8, 101)]),
        make_df(spark, "bo_loans", [LOAN, LOAN]),
        make_df(spark, "mo_applications", APPLICATIONS * 2),
    )


def test_rebuilds_tape_from_source_systems(spark):
    expected = {
        "nr_pool": 471,
        "bedr_trmn": 500,
        "perc_akternte": 3,
        "dtm_rnte_herzn": JUNE,
        "sldo_achtrstnd": 30,
        "wrde_aantl_mnd_achtr": 2,
        "bedr_dept": 15,
        "bedr_vov": 200,
        "postcode": "1234AB",
        "dti": 4,
        "ltv": 50,
    }
    tape_df = source_systems.rebuild_tape(*sources(spark)).orderBy("loan_identifier")
    assert tape_df.select(*expected).collect() == [
        tuple(expected.values()),
        (None,) * len(expected),
    ]


def test_arrears_status_computes_each_column_maximum_independently(spark):
    tape_df = make_df(
        spark, esma.TAPE_B_SCHEMA, [{"loan_identifier": "8101", "account_status": 2}]
    )
    assert_rows_equal(
        source_systems.build_arrears_status(*sources(spark), tape_df),
        [
            (7, 101, "7101", JUNE, "b", "Buy", False, None, None),
            (8, 101, "8101", None, None, None, True, 2, None),
        ],
    )


def test_details_explode_array_combinations_and_notices_keep_all_tranches(spark):
    tranches_df, loans_df, _ = sources(spark)
    details_df = source_systems.get_pooled_tranche_details(tranches_df, loans_df, [471])
    assert details_df.count() == details_df.distinct().count() == 2 * 2 * 2
    notices_df = source_systems.get_tranche_notices(tranches_df, loans_df).select(
        "nr_lnng", "bkr_code_1"
    )
    assert_rows_equal(notices_df, [(7, "A"), (8, None)])


def test_new_applications_include_booked_balances(spark):
    credits = [
        ("€ 100,50", "New", "2026-06-30"),
        ("-20", None, "2026-07-01"),
        ("999", " EXISTING", "2026-07-01"),
        ("999", "New", "2026-06-29"),
    ]
    application = {
        "loannumber": 7,
        "applicationindexnumber": 1,
        "applicationdate": "2026-07-31",
        "tranches": [
            (None, None, amount, origin, None, day) for amount, origin, day in credits
        ],
        "statuses": [(2, "open", "2026-07-01"), (1, "signed", "2026-07-02")],
    }
    late_application = {**application, "loannumber": 8, "applicationdate": "2026-08-01"}
    applications_df = source_systems.get_new_applications(
        make_df(spark, "mo_applications", [application, late_application]), JUNE, JULY
    )
    schema = """loan_identifier STRING, borrower_identifier STRING, current_balance DOUBLE,
        retained_amount DOUBLE"""
    tape_df = make_df(spark, schema, [("7101", "b", 90, 10), ("9101", "b", 5)])
    report_df = source_systems.with_booked_balances(applications_df, tape_df)
    columns = (
        "application_type",
        "credit",
        "status",
        "booked_balance",
        "borrower_total",
    )
    assert_rows_equal(
        report_df.select(*columns), [("Unknown", 120.5, "signed", 100.0, 105.0)]
    )


def test_deposits_are_allocated_to_lowest_numbered_tranche_of_last_complete_month(
    spark,
):
    def make_records_df(fields, rows):
        schema = ", ".join(
            f"{name} STRING" for name in (*fields, "file_path", "line_no")
        )
        return make_df(spark, schema, rows)

    tranche_rows = [
        ("7", "10", "2026-06-30"),
        ("7", "9", "2026-06-30"),
        ("7", "1", "2026-07-15"),
    ]
    allocated_df = source_systems.allocate_deposits(
        make_records_df(source_systems.POOL_TRANCHE_FIELDS, tranche_rows),
        make_records_df(source_systems.POOL_LOAN_FIELDS, [("7", "2026-06-30", "12,5")]),
    )
    columns = ("loanpartnumber", "construction_deposit", "sustainability_deposit")
    assert_rows_equal(allocated_df.select(*columns), [(9, 12.5, 0.0), (10, 0.0, 0.0)])
