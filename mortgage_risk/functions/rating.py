"""Conversions between probability of default (PD) and the 18-grade master rating scale."""

from __future__ import annotations

from mortgage_risk.functions.sql import case_when, literal, literals

# Grades 1 to 17 as (upper bound on point-in-time PD, PD of the grade), both in percent.
# The upper bound is exclusive for grade 1 and inclusive for all other grades.
MASTER_SCALE = (
    (0.01, 0.0),
    (0.04, 0.03),
    (0.09, 0.07),
    (0.15, 0.13),
    (0.23, 0.19),
    (0.38, 0.30),
    (0.73, 0.49),
    (1.42, 1.10),
    (2.25, 1.85),
    (3.21, 2.75),
    (4.29, 3.75),
    (5.61, 4.91),
    (11.18, 6.43),
    (27.89, 19.45),
    (46.0, 40.0),
    (60.86, 52.92),
    (99.99, 70.0),
)
DEFAULT_GRADE = len(MASTER_SCALE) + 1


def pd_to_grade(pd: str, fallback: str = "NULL") -> str:
    """Map a PD in percent to its grade, or to ``fallback`` if null or above the highest bound."""
    rules = [
        (f"{pd} {'<' if grade == 1 else '<='} {literal(upper_bound)}", str(grade))
        for grade, (upper_bound, _) in enumerate(MASTER_SCALE, start=1)
    ]
    return case_when(rules, fallback)


def grade_to_pd(grade: str) -> str:
    """Map a grade to its representative PD in percent. The default grade maps to 100."""
    return f"try_element_at(array({literals(pd for _, pd in MASTER_SCALE)}, 100D), {grade})"
