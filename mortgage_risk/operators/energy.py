"""Normalise registered energy labels and impute missing ones from build year and property type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.functions.sql import case_when, is_in, literal
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    first_row_per_key,
)
from mortgage_risk.portfolios import Portfolios, portfolio_case_expr

# Inclusive upper bounds of the build year bands; the newest band is open-ended. Each string in
# TYPICAL_LABELS holds one label per band, oldest first.
BUILD_YEAR_EDGES = (1945, 1964, 1974, 1991, 1999, 2005)
TYPICAL_LABELS = {
    "house": "GFDCBBA",
    "apartment": "GEFCBBA",
    "terraced": "FECCBAA",
    "other": "AAACBAA",
}
# ECB property type codes by category. Unlisted codes map to "other".
PROPERTY_TYPES = {"house": (1, 3, 5, 6, 7), "apartment": (2,), "terraced": (4,)}


def _typical_label_expr(
    category_conditions: dict[str, str], default_category: str, year_col: str
) -> str:
    """Return SQL for the typical label given the build year and first matching category.

    A null build year falls in the oldest band.
    """
    labels_expr = case_when(
        (
            (condition, literal(TYPICAL_LABELS[category]))
            for category, condition in category_conditions.items()
        ),
        literal(TYPICAL_LABELS[default_category]),
    )
    band_cases = [
        (f"{year_col} > {edge}", str(band))
        for band, edge in enumerate(BUILD_YEAR_EDGES, start=2)
    ]
    return f"substr({labels_expr}, {case_when(reversed(band_cases), '1')}, 1)"


def get_main_properties(collateral: DataFrame) -> DataFrame:
    """Return the mid-office main collateral rows with ``energy_label`` and ``imputed`` added.

    Text stating that no valid (Dutch: "geldig") label exists maps to G; A+ and similar map to A.
    """
    category_conditions = {"house": "typeofrealestate RLIKE '(?i)house'"}
    label_expr = case_when(
        [
            (
                "energylabel IS NULL",
                _typical_label_expr(
                    category_conditions, "apartment", "constructionyear"
                ),
            ),
            ("energylabel RLIKE '(?i)gel'", "'G'"),
            ("energylabel RLIKE '(?i)a'", "'A'"),
        ],
        "energylabel",
    )
    main_collateral = collateral.filter("ismaincollateral = 'T'")
    return derive_columns(
        main_collateral, energy_label=label_expr, imputed="energylabel IS NULL"
    )


def with_registered_labels(exposures: DataFrame, collateral: DataFrame) -> DataFrame:
    """Add the label of the main property in each loan's most recent application."""
    latest_df = first_row_per_key(
        get_main_properties(collateral),
        ["loannumber"],
        "applicationindexnumber DESC, collateralindexnumber",
    )
    labels = select_columns(
        latest_df,
        loan_number="string(loannumber)",
        registered_label="energy_label",
        registered_imputed="imputed",
    )
    keyed_df = derive_columns(exposures, loan_number="left(loan_identifier, 7)")
    return join_lookup(keyed_df, labels, ["loan_number"])


def with_energy_labels(exposures: DataFrame, portfolios: Portfolios) -> DataFrame:
    """Add ``energy_label`` and ``imputed``, from the tape or from ``with_registered_labels``."""
    category_conditions = {
        category: is_in("property_type", codes)
        for category, codes in PROPERTY_TYPES.items()
    }
    typical_label = _typical_label_expr(
        category_conditions, "other", "construction_year"
    )
    registered_imputed = "coalesce(registered_imputed, FALSE)"
    return derive_columns(
        exposures,
        energy_label=portfolio_case_expr(
            portfolios,
            lambda p: typical_label if p.property_on_tape else "registered_label",
        ),
        imputed=portfolio_case_expr(
            portfolios, lambda p: "TRUE" if p.property_on_tape else registered_imputed
        ),
    )
