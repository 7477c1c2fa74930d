"""Reconcile every tranche across the stored layers of a monthly close.

Each layer is keyed by tranche and month, and may have ``stage``, ``balance`` and ``provision``
columns. A single shuffle co-locates a tranche's rows from all layers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame

from mortgage_risk.functions.numbers import total
from mortgage_risk.functions.sql import case_when, literal
from mortgage_risk.keys import MONTH, TRANCHE_MONTH_KEY
from mortgage_risk.operators.relational import derive_columns, aggregate_by, union_all

_COMPARED_COLUMNS = ("stage", "balance", "provision")
# Column with the reason a row is excluded from the next layer; null if the row is expected there.
_EXCLUDED = "left_out"


def _layer_step_expr(
    source: str,
    target: str,
    layer_columns: Mapping[str, list[str]],
    exclusions: Collection[str],
) -> str:
    """Return a SQL struct expression that compares a tranche between two consecutive layers."""
    rows_in = f"{source}_rows"
    rows_out = f"{target}_rows"
    source_exclusion = f"IF({rows_in} > 0, {source}_{_EXCLUDED}, NULL)"
    exclusion_reason = source_exclusion if source in exclusions else "string(NULL)"
    common_columns = (
        name
        for name in _COMPARED_COLUMNS
        if name in layer_columns[source] and name in layer_columns[target]
    )
    break_reason = case_when(
        [
            (f"{rows_in} > 1 OR {rows_out} > 1", "'doubled'"),
            (f"{rows_in} = 0", "'added'"),
            (f"{rows_out} = 0", f"nvl2({exclusion_reason}, NULL, 'lost')"),
            (
                f"{exclusion_reason} IS NOT NULL",
                f"'kept, though ' || {exclusion_reason}",
            ),
            *(
                (f"NOT {source}_{c} <=> {target}_{c}", literal(f"{c} changed"))
                for c in common_columns
            ),
        ]
    )
    provision = (
        f"coalesce({target}_provision, 0)"
        if "provision" in layer_columns[target]
        else "double(NULL)"
    )
    return f"""struct({literal(target)} AS layer, {rows_in} AS rows_in, {rows_out} AS rows_out,
        {provision} AS provision, {exclusion_reason} AS excuse, {break_reason} AS broken)"""


def build_tranche_steps(
    layers: Mapping[str, DataFrame], exclusions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per tranche, month and layer transition, with the first layer's ``balance``.

    ``is_break`` flags reconciliation breaks, and ``reason`` describes the break or explains an
    intentional exclusion. ``exclusions`` gives, for some layers, the tranches expected to be
    ``left_out`` of the next. These few reasons are joined after aggregating, because a string
    aggregate would make Spark use sort-based instead of hash aggregation for all rows.
    """
    layer_columns = {
        name: [column for column in _COMPARED_COLUMNS if column in df.columns]
        for name, df in layers.items()
    }
    aggregations = {}
    for index, (name, columns) in enumerate(layer_columns.items()):
        aggregations[f"{name}_rows"] = f"count_if(layer = {index})"
        for column in columns:
            agg_func = "sum" if column == "provision" else "max"
            aggregations[f"{name}_{column}"] = (
                f"{agg_func}(IF(layer = {index}, {column}, NULL))"
            )
    all_layers = union_all(
        derive_columns(
            df.select(*TRANCHE_MONTH_KEY, *layer_columns[name]), layer=str(index)
        )
        for index, (name, df) in enumerate(layers.items())
    )
    # Each layer has one row per key, so partial aggregation before the shuffle only widens rows.
    tranches = aggregate_by(
        all_layers.repartition(*TRANCHE_MONTH_KEY), TRANCHE_MONTH_KEY, **aggregations
    )
    for name, df in exclusions.items():
        reason_agg = {f"{name}_{_EXCLUDED}": f"max({_EXCLUDED})"}
        reasons = aggregate_by(
            df.filter(f"{_EXCLUDED} IS NOT NULL"), TRANCHE_MONTH_KEY, **reason_agg
        )
        tranches = tranches.join(reasons, list(TRANCHE_MONTH_KEY), "left")
    steps = tranches.selectExpr(
        "portfolio",
        MONTH,
        "loan_identifier",
        f"{next(iter(layers))}_balance AS balance",
        f"inline(array({', '.join(_layer_step_expr(*pair, layer_columns, exclusions) for pair in pairwise(layers))}))",
    )
    classified_steps = derive_columns(
        steps,
        reason="IF(rows_in + rows_out > 0, coalesce(broken, excuse), NULL)",
        is_break="rows_in + rows_out > 0 AND broken IS NOT NULL",
    )
    return classified_steps.drop("excuse", "broken")


def compact_steps(steps: DataFrame) -> DataFrame:
    """Aggregate the steps that have no ``reason``; the findings and summary are unaffected."""
    df = derive_columns(
        steps, loan_identifier="nvl2(reason, loan_identifier, NULL)", held="rows_in > 0"
    )
    sums = {
        name: f"sum({name})" for name in ("balance", "rows_in", "rows_out", "provision")
    }
    group_keys = [name for name in df.columns if name not in sums]
    return aggregate_by(df, group_keys, **sums).select(*steps.columns)


def get_findings(steps: DataFrame) -> DataFrame:
    """Return the steps that are intentional exclusions or reconciliation breaks."""
    return steps.filter("reason IS NOT NULL").drop("provision")


def summarise_layers(steps: DataFrame) -> DataFrame:
    """Summarise input, output and dropped rows per portfolio, month and layer."""
    is_dropped = "rows_in > 0 AND rows_out = 0"
    return aggregate_by(
        steps,
        ("portfolio", MONTH, "layer"),
        rows_in="sum(rows_in)",
        rows_out="sum(rows_out)",
        dropped=f"count_if({is_dropped})",
        dropped_balance=total("balance", where=is_dropped),
        carried_balance=total("balance", where="rows_in > 0 AND rows_out > 0"),
        provision="sum(provision)",
        breaks="count_if(is_break)",
    )


def compute_sign_off(summary: DataFrame) -> DataFrame:
    """Mark each month as signed off unless any layer of either portfolio has a break."""
    return aggregate_by(
        summary, [MONTH], breaks="sum(breaks)", signed_off="sum(breaks) = 0"
    )
