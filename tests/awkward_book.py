"""Generate a small loan book with boundary values and malformed text in every field.

All data is synthetic. It satisfies only the invariants that real deliveries guarantee: source
system keys are populated, and rows with the same record number are exact duplicates.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count

from mortgage_risk.functions.months import month_end

MONTHS = [month_end(date(2025, 4, 1), offset) for offset in range(18)]
LOAD_TIMES = [
    datetime(2026, 7, 31, 22),
    datetime(2026, 8, 31, 13),
    datetime(2026, 8, 31, 22),
    datetime(2026, 9, 30, 22),
]

BAD_TEXT = (None, "", " ", "ND", "ND5", "ND,5", "ND,7", " ND", "nd")
BAD_NUMBERS = (
    "1e5",
    "12,5",
    " 42.50 ",
    "0",
    "-0.00",
    "-12",
    ".5",
    "5.",
    "+5",
    "NaN",
    "7\n",
    "\t7",
)
BAD_DATES = (
    "2026-02-30",
    "31-02-2026",
    "1899-12-01",
    "2026-1-5",
    " 2026-03-01 ",
    "2026-13",
)

FIELD_VALUES = {
    "loan_term": ("360", "360.00", "240", "24", "25", "30", "31", "0"),
    "interest_rate_reset_interval": ("120", "60"),
    "number_months_in_arrears": ("0", "1", "2", "15", "45", "-15", "120", "121"),
    "construction_year": (
        "1945",
        "1946",
        "1964",
        "1974",
        "1991",
        "1999",
        "2005",
        "2006",
    ),
    "primary_income": ("30000", "64000.50", "125000"),
    "secondary_income": ("0", "21000.25"),
    "original_balance": ("98000.00", "98000.01", "150001.005", "49999.99"),
    "payment_due": ("0", "250.10", "900"),
    "debt_to_income": ("2.5", "4.75"),
    "current_interest_rate": ("4.10", "4.11", "1.5", "0.00", "-0.49", "-100", "ND5"),
    "current_interest_rate_margin": ("1.2",),
    "original_loan_to_value": ("49.99", "50", "70", "89.999", "90"),
    "current_loan_to_value": (
        "39.9",
        "40",
        "60",
        "65",
        "80",
        "80.01",
        "95",
        "100",
        "110",
        "140",
    ),
    "valuation_amount": ("100000.00", "250000"),
    "current_valuation_amount": ("60000", "120001.00", "300000"),
    "debt_service_coverage_ratio": ("3.2",),
    "loss_on_sale": ("ND5", "ND5", "ND5", "0", "0.00", " 0", "1200.00"),
    "geographic_region_list": ("NL901", "NL910", "NLZZZ"),
}
ESMA_CODES = {
    "borrowers_employment_status": ("EMRS", "UNEM", "STNT", "emrs"),
    "purpose": ("PURC", "XXXX"),
    "payment_type": ("FRXX", "FIXE", "BLLT", "BLLT", "OTHR"),
    "principal_payment_frequency": ("MNTH",),
    "interest_rate_type": ("FXRL", "FLIF", "OTHR"),
    "account_status": ("PERF", "ARRE", "ARRE", "ARRE", "DFLT", "RDMD"),
    "occupancy_type": ("FOWN",),
    "property_type": ("RHOS", "RFLT"),
    "original_valuation_type": ("FIEI",),
    "current_valuation_type": ("IDXD",),
    "type_of_guarantee_provider": ("NHGX", "NGUA"),
}
ECB_CODES = {
    "borrowers_employment_status": ("1", "4", "7"),
    "purpose": ("1", "17", "18", "01"),
    "repayment_method": ("1", "2"),
    "payment_type": ("1", "2", "6", "3"),
    "type_of_guarantee_provider": ("7", "1"),
    "property_type": ("1", "2", "4", "9"),
    "account_status": ("1", "2", "2", "2", "3", "4"),
}
ARREARS = (
    "4.99",
    "5",
    "5.00",
    "5.01",
    "10",
    "10",
    "300",
    "950",
    "1000",
    "4000",
    "9000",
    "-10",
)
BALANCES = ("100000.00", "100000.00", "99999.00", "43210.98", "500", "0.00", "-25.5")
DEPOSITS = ("0.00", "0.00", "0.00", "500", "7000.10")


class EdgeCaseBookBuilder:
    """Generate rows for every incrementally loaded input table from a single random seed."""

    def __init__(self, seed: int, num_loans: int = 40):
        self.random = random.Random(seed)
        self.tables: dict[str, list] = defaultdict(list)
        self._numbers = count(1)
        for loan in range(num_loans):
            # Use a low corruption rate for half the loans so that long arrears spells stay intact.
            self.damage = 1.0 if loan % 2 else 0.15
            self._add_loan(loan)
        self._add_extracts(num_loans)
        self._add_cured_default()
        for rows in self.tables.values():
            self.random.shuffle(rows)

    def pick(self, *values):
        return self.random.choice(values)

    def sometimes(self, chance: float) -> bool:
        return self.random.random() < chance

    def spoil(self, value, replacements=(None,), chance: float = 0.04):
        return (
            self.pick(*replacements) if self.sometimes(chance * self.damage) else value
        )

    def amount(self) -> Decimal | None:
        base_amount = Decimal(self.pick("0", "98001", "99999.01", "100000", "250000"))
        return self.spoil(base_amount, chance=0.1)

    def several(self, factory) -> list | None:
        return self.spoil(
            [self.spoil(factory()) for _ in range(self.pick(0, 1, 1, 2, 4))]
        )

    def _keep(self, table: str, row: dict) -> None:
        self.tables[table] += [row] * (2 if self.sometimes(0.05) else 1)

    def _deliver(self, table: str, month: date, fields: dict) -> None:
        """Add a row with an on-time or late arrival timestamp, and occasionally a correction."""
        for _ in range(2 if self.sometimes(0.1) else 1):
            delay = timedelta(days=self.pick(*[5] * 12, 14, 15, 60))
            arrival_time = datetime.combine(month, time(23)) + delay
            row = {
                name: self.spoil(
                    value, BAD_TEXT + (BAD_DATES if "date" in name else BAD_NUMBERS)
                )
                for name, value in fields.items()
            }
            row["etl_source_file"] = row.get("etl_source_file") or "202613_esma"
            self._keep(
                table,
                {**row, "etl_row": next(self._numbers), "etl_updated": arrival_time},
            )

    def _add_loan(self, loan: int) -> None:
        for part in range(101, 101 + self.pick(1, 1, 2, 3)):
            self._add_tranche("B", loan, f"{6000000 + loan}{part}")
            self._add_tranche("A", loan, f"{7000000 + loan}-{part}")
        for load_time in LOAD_TIMES:
            if not self.sometimes(0.1):
                self._add_snapshots(loan, load_time)
        for _ in range(3):
            self._add_register_entries(loan)

    def _borrower(self, loan: int) -> int:
        """Return a borrower ID. The first loans share a landlord, and a tranche may change borrower."""
        return 40000000 + self.spoil(loan if loan > 6 else 0, (loan + 1,))

    def _property(self, loan: int) -> int:
        return 8200 + loan * 2 + self.spoil(0, (1, 1, 1, 2), 0.06)

    def _add_tranche(self, portfolio: str, loan: int, tranche_id: str) -> None:
        choices = {**FIELD_VALUES, **(ECB_CODES if portfolio == "A" else ESMA_CODES)}
        base_values = {name: self.pick(*values) for name, values in choices.items()}
        in_arrears = False
        maturity_year = self.pick(2024, 2026, 2027, 2040, 2055, 2070)
        for month in MONTHS[self.pick(0, 0, 0, 5, 12) :]:
            in_arrears ^= self.sometimes(0.15 if in_arrears else 0.08)
            if self.sometimes(0.04):
                continue
            fields = {
                name: self.spoil(base_values[name], choices[name], 0.15)
                for name in choices
            }
            fields.update(
                loan_identifier=tranche_id,
                borrower_identifier=str(self._borrower(loan)),
                current_balance=self.spoil(BALANCES[0], BALANCES, 0.3),
                arrears_balance=self.pick(*ARREARS) if in_arrears else "0.00",
            )
            dates = {
                "loan_origination_date": self.pick(
                    date(2025, 10, 31), date(2026, 1, 1)
                ),
                "date_of_loan_maturity": date(maturity_year, 1, 1),
                "interest_revision_date_1": month_end(
                    month, self.pick(95, 96, 144, 300)
                ),
            }
            if portfolio == "A":
                self._add_ecb_row(month, fields, dates)
                fields.update(
                    {name: self.pick(*codes) for name, codes in ESMA_CODES.items()}
                )
            if portfolio == "B" or month >= MONTHS[-3]:
                self._add_esma_rows(portfolio, loan, month, fields, dates)

    def _add_ecb_row(self, month: date, fields: dict, dates: dict[str, date]) -> None:
        row = {
            **fields,
            **{name: f"{day:%Y-%m}" for name, day in dates.items()},
            "pool_cut_off_date": month.strftime(
                self.spoil(
                    "%d-%m-%Y", ("%d.%m/%Y", " %d/%m/%Y ", "15-%m-%Y", "%Y-%m-%d"), 0.1
                )
            ),
            "pool_identifier": "KVA",
            "retained_amount": self.pick(*DEPOSITS),
            "date_last_current": f"{month_end(month, self.pick(1, 0, -2, -3, -5, -7, -30)):%Y-%m}",
            "date_last_in_arrears": self.pick("ND,5", str(month_end(month, -1))),
        }
        self._deliver("ecb_tape", month, row)

    def _add_esma_rows(
        self,
        portfolio: str,
        loan: int,
        month: date,
        fields: dict,
        dates: dict[str, date],
    ) -> None:
        def make_file_name() -> str:
            pool_id = 471 + self.spoil(loan // 2 % 2, (7,))
            if portfolio == "A":
                return f"{month:%Y%m}_esma_rrel_{pool_id}.csv"
            return f"inbound/book_b/esma_rrel_monthly_pool{pool_id}_{month:%Y_%m}.csv"

        date_format = "%d-%m-%Y" if portfolio == "A" else "%Y-%m-%d"
        all_dates = {
            **dates,
            "pool_additional_date": MONTHS[0],
            "valuation_date": MONTHS[0],
        }
        fields = {
            **fields,
            **{name: day.strftime(date_format) for name, day in all_dates.items()},
        }
        extra_fields = {
            "etl_source_file": make_file_name(),
            "deposit_amount": self.pick(*DEPOSITS),
        }
        self._deliver("esma_loans", month, {**fields, **extra_fields})
        for _ in range(2 if self.sometimes(0.15) else 1):
            extra_fields = {
                "etl_source_file": make_file_name(),
                "property_identifier": str(self._property(loan)),
            }
            self._deliver("esma_collateral", month, {**fields, **extra_fields})

    def _add_cured_default(self) -> None:
        """Add a clean tranche that defaults and cures, with a late correction zeroing its last balance."""
        deliveries = [(month, 5, "1000") for month in MONTHS] + [(MONTHS[-1], 60, "0")]
        for month, delay_days, balance in deliveries:
            row = {
                "etl_updated": datetime.combine(
                    month + timedelta(days=delay_days), time()
                ),
                "etl_source_file": f"inbound/book_b/esma_rrel_monthly_pool471_{month:%Y_%m}.csv",
                "loan_identifier": "6999999101",
                "borrower_identifier": "49999999",
                "property_identifier": "9999",
                "pool_additional_date": str(MONTHS[0]),
                "account_status": "ARRE",
                "current_balance": balance,
                "current_interest_rate": "4",
                "arrears_balance": "50" if month in MONTHS[:3] else "0",
            }
            for table in ("esma_loans", "esma_collateral"):
                self._keep(table, {**row, "etl_row": next(self._numbers)})

    def _day(self) -> date | None:
        return self.pick(None, date(2026, 1, 1), date(2049, 12, 31), date(2050, 1, 1))

    def _day_text(self) -> str | None:
        return self.spoil(
            self.pick("2026-06-30", "2026-07-01", "2026-09-23"), BAD_DATES, 0.15
        )

    def _add_snapshots(self, loan: int, load_time: datetime) -> None:
        pick = self.pick
        random_amount = self.amount
        random_list = self.several
        snapshot_key = {"nr_lnng": 6000000 + loan, "etl_updated": load_time}
        valuation_methods = ("Geen", "geen", "Model", None)
        self._keep(
            "bo_loans",
            {
                **snapshot_key,
                "nr_klnt": self.spoil(self._borrower(loan)),
                "bedr_cnsmptf": pick(random_amount(), Decimal(50000)),
                "arrears": random_list(
                    lambda: (self._day(), "late", random_amount(), pick(None, 1, 2))
                ),
                "deposits": random_list(
                    lambda: ("build", pick(None, Decimal(250), Decimal(501)))
                ),
                "collaterals": random_list(
                    lambda: (
                        self.spoil(self._property(loan)),
                        random_amount(),
                        pick(*valuation_methods),
                    )
                ),
                "notices": random_list(
                    lambda: (pick(1, 2), self._day(), self._day(), "A")
                ),
            },
        )
        for index in range(1, pick(2, 3, 4)):
            tranche = {
                "nr_lnngdl": 100 + index,
                "dtm_ing_lnngdl": self._day(),
                "lptd_lnngdl": pick(None, 360),
                "bedr_hfdsm_lnngdl": random_amount(),
                "aantl_mnd_rntevst": pick(None, 30, 120),
                "pools": random_list(lambda: (pick(471, 472, 478, None), self._day())),
                "schedules": random_list(lambda: (random_amount(), self._day())),
                "rates": random_list(
                    lambda: (pick(None, Decimal("4.10")), self._day(), self._day())
                ),
            }
            self._keep("bo_tranches", {**snapshot_key, **tranche})
            self._add_application(self.spoil(loan, (loan + 900,)), index, load_time)

    def _add_application(self, loan: int, index: int, load_time: datetime) -> None:
        pick = self.pick
        random_amount = self.amount
        random_list = self.several
        random_date = self._day_text
        key = {
            "loannumber": 6000000 + loan,
            "applicationindexnumber": index,
            "etl_updated": load_time,
        }
        credit_amounts = (
            "98000,00",
            "98000,01",
            "€ 300000,50",
            "-5.25",
            "1.000,00",
            " 250000 ",
            None,
        )
        origins = ("New", " EXISTING ", "Deactivated", None)
        application = {
            "applicationdate": random_date(),
            "applicationtype": pick(" NewLoan ", " ", None),
            "purpose": pick("Consumptive", "consumptive"),
            "testincomes": random_list(random_amount),
            "searchkeys": random_list(
                lambda: pick("x/12345ab/9999ZZ", "1011AB", "12AB")
            ),
            "appliedmarketvalue_total": random_amount(),
            "tranches": random_list(
                lambda: (
                    pick(101, 102),
                    random_amount(),
                    pick(*credit_amounts),
                    pick(*origins),
                    "",
                    random_date(),
                )
            ),
            "statuses": random_list(
                lambda: (pick(None, 1, 2), pick("Sent", "Signed"), random_date())
            ),
        }
        self._keep("mo_applications", {**key, **application})
        for property_id in {
            self._property(loan % 900) for _ in range(pick(0, 1, 1, 8))
        }:
            collateral = {
                "collateralindexnumber": property_id,
                "marketvalue": random_amount(),
                "appliedmarketvalue": random_amount(),
                "ismaincollateral": pick("T", "T", "T", "F", None),
                "typeofrealestate": pick("HOUSEBOAT", "Apartment", None),
                "constructionyear": pick(None, 1945, 1964, 1965, 2006),
                "energylabel": pick(
                    None, None, "A++", "B", "c", "D", "", "Geen GELDIG label"
                ),
                "collateralstatus": pick("BridgingCollateral", "CurrentHome"),
                "isavailablevaluationreport": pick(
                    "Y", "y", "N", "WOZ Beschikking", None
                ),
                "constructionsite": pick(None, None, ""),
                "country": self.spoil("NL", ("nl", "NL ", "BE", None), 0.1),
            }
            self._keep("mo_collateral", {**key, **collateral})

    def _add_register_entries(self, loan: int) -> None:
        pick = self.pick
        borrower_id = self._borrower(loan)
        dotted_id = f"{borrower_id:,}".replace(",", ".")
        person_id = pick(f"{borrower_id}", f"{borrower_id}.0", dotted_id, "1.0.0", None)
        provided_flag = pick("Yes", "Yes", "No", "yes", None)
        headers, cells = pick(
            (["nr_pers", "Provided"], [person_id, provided_flag]),
            (
                [None, "Provided?", "provided on", " NR_PERS "],
                ["", provided_flag, "Yes", person_id],
            ),
            (["nr_pers", "provided"], [person_id]),
            (["nrXpers", "provided"], [person_id, provided_flag]),
        )
        sheet_names = (
            "May 26",
            "x JUNE\t 26",
            "april 2026",
            "mei 26",
            "October 25 or May 26",
            "May26",
        )
        self.tables["insurance_sheets"].append(
            (next(self._numbers), pick(*sheet_names), headers, cells)
        )
        forbearance_flags = (
            "Default",
            "Performing",
            "Probation",
            "default",
            "Ended",
            None,
        )
        change = {
            "change_id": next(self._numbers),
            "changed_at": pick(*LOAD_TIMES[:2]),
            "pool_cut_off_date": self.spoil(
                pick(MONTHS[6], MONTHS[-2], date(2026, 8, 15))
            ),
            "loan_identifier": self.spoil(f"{6000000 + loan}101"),
            "borrower_identifier": pick(str(borrower_id), str(borrower_id), None),
            "reason": pick("60 DPD+", "", None),
            "forbearance_flag": pick(*forbearance_flags),
            "forborne_exposure": self.amount(),
        }
        self._keep("forbearance_changes", change)

    def _add_file(self, path: str, columns: dict, num_records: int) -> None:
        header = self.random.sample(list(columns), len(columns))
        header += self.pick([], [], [header[0]], ["", "Née", "née"])
        lines = [";".join(header)]
        for _ in range(num_records):
            fields = [self.pick(*columns.get(name, ("é", "1"))) for name in header]
            line = ";".join(
                self.spoil(field, ("", f" {field} ", *BAD_NUMBERS)) for field in fields
            )
            lines.append(
                self.spoil(line, ("", " ", f"{line};", line.rpartition(";")[0]), 0.1)
            )
        encoding = self.pick("utf-8", "latin-1")
        self.tables["source_lines"] += [
            {"file_path": path, "line_no": line_no, "raw_line": line.encode(encoding)}
            for line_no, line in enumerate(lines, start=1)
        ]

    def _add_extracts(self, num_loans: int) -> None:
        loan_numbers = [str(6000000 + loan) for loan in range(num_loans)]
        person_ids = [str(40000000 + loan) for loan in range(num_loans)]
        cut_off_dates = ("2026-08-31", "2026-08-31", "2026-09-30", "2026-09-31")
        amounts = ("1,50", "2.25", "7")
        pool_fields = {"loannumber": loan_numbers, "cut_off_date": cut_off_dates}
        loan_amount_cols = (
            "construction_deposit",
            "sustainability_deposit",
            "arrears_amount",
        )
        metric_cols = (
            "original_balance",
            "net_current_balance",
            "retained_amount",
            "pd",
            "lgd",
            "ecl",
        )
        extracts = {
            "pooldownload_lp": {
                **pool_fields,
                "loanpartnumber": ("101", "102.0", "9", "-3", "70000", "x"),
                "balance": amounts,
            },
            "pooldownload_ln": {
                **pool_fields,
                **dict.fromkeys(loan_amount_cols, amounts),
            },
            "consumers": {
                "nr_pers": person_ids,
                "naam": ("Zoë",),
                "kd_ntnltt": ("NL", "de", "TR"),
            },
            "loan_purchases": {
                "loan_identifier": [f"{number}101" for number in loan_numbers[:7]],
                "borrower_identifier": person_ids[:2],
                "pool_cut_off_date": cut_off_dates,
                **dict.fromkeys(metric_cols, amounts),
            },
        }
        for folder, file_date in (
            ("a", "20260930"),
            ("b/c", "20260930"),
            ("b", "20260231"),
        ):
            for name, columns in extracts.items():
                self._add_file(
                    f"{folder}/{name}_{file_date}.csv", columns, 2 * num_loans
                )
        self._add_file(
            "a/audit_request_20260930.csv", {"loannumber": [*loan_numbers, 'x"1']}, 9
        )
        self._add_file("audit_request_20260930.csv", {"nr_pers": person_ids}, 3)
        self._add_file(
            "a/Odd name=1.csv", {"n": ("1", "-12345678901234567"), "x": ("1", "2.5")}, 2
        )
        self._add_file("a/header_only_20260930.csv", {"n": ()}, 0)
        self.tables["source_lines"] += [
            {"file_path": "a/letter_stops_20260930.csv", "line_no": 1, "raw_line": b""},
            {"file_path": "a/headless_20260930.csv", "line_no": 2, "raw_line": b"1;2"},
        ]
