"""Find borrowers connected through shared properties or transferred tranches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mortgage_risk.functions.numbers import total
from mortgage_risk.operators.relational import join_lookup, select_columns, aggregate_by
from mortgage_risk.sources.scratch import iterate, materialize

_EDGE_COLUMNS = ("high", "low")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return aggregate_by(edges, _EDGE_COLUMNS, moved="any(moved)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by(edges, ["high AS low"], lowest="min(low)")
    joined = join_lookup(edges, min_neighbours, ["low"])
    return select_columns(
        joined, "high", low="coalesce(lowest, low)", moved="lowest IS NOT NULL"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by(edges, ["high"], lowest="min(low)")
    return select_columns(
        join_lookup(edges, min_neighbours, ["high"]),
        high="IF(low = lowest, high, low)",
        low="lowest",
        moved="moved OR low <> lowest",
    )


def tranche_holders(tape: DataFrame) -> DataFrame:
    """Return the distinct, non-null (tranche, borrower) pairs on the tape."""
    return tape.select("loan_identifier", "borrower_identifier").dropna().distinct()


def find_connected_holdings(holdings: DataFrame, seed_tranches: DataFrame) -> DataFrame:
    """Return the (tranche, borrower) pairs transitively connected to ``seed_tranches``.

    The breadth-first search starts from those tranches only, so ``holdings`` is just scanned and
    filtered. It takes two iterations, plus one for each transfer that leads to another borrower.
    """

    def filter_holdings(join_key: str, visited: DataFrame) -> DataFrame:
        return join_lookup(
            holdings, visited.select(join_key).distinct(), [join_key], "left_semi"
        ).distinct()

    def expand_search(visited: DataFrame) -> DataFrame:
        return filter_holdings(
            "borrower_identifier",
            materialize(filter_holdings("loan_identifier", visited)),
        )

    iterations = iterate(seed_tranches, expand_search)
    previous_count = None
    while (count := (connected := next(iterations)).count()) != previous_count:
        previous_count = count
    return connected


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``high``, ``low``) to one edge from each node to its component's minimum node.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each iteration halves path lengths, and no task ever holds a whole component.
    """
    iterations = iterate(
        edges,
        lambda df: _deduplicate_edges(_small_star(_deduplicate_edges(_large_star(df)))),
    )
    return next(df for df in iterations if df.filter("moved").isEmpty()).select(
        *_EDGE_COLUMNS
    )


def build_borrower_groups(holdings: DataFrame, tape: DataFrame) -> DataFrame:
    """Return each borrower in ``holdings`` with their group's ID, size and balance on ``tape``.

    Each property's borrowers are linked only to its minimum borrower ID, so the edge count is
    linear in the number of borrowers.
    """
    min_borrowers = aggregate_by(
        holdings,
        ["property_identifier"],
        low="min(borrower_identifier)",
        shared="count(*) > 1",
    )
    shared_holdings = join_lookup(
        holdings, min_borrowers.filter("shared"), ["property_identifier"], "inner"
    )
    links = shared_holdings.filter("low < borrower_identifier")
    edges = materialize(
        select_columns(links, "low", high="borrower_identifier").distinct()
    )
    roots = select_columns(
        find_connected_components(edges), borrower_identifier="high", root="low"
    )

    balances = aggregate_by(
        tape, ["borrower_identifier"], balance="sum(current_balance)"
    )
    borrowers = holdings.select("borrower_identifier").distinct()
    members = select_columns(
        borrowers.join(roots, "borrower_identifier", "left"),
        "borrower_identifier",
        group_id="coalesce(root, borrower_identifier)",
    )
    groups = aggregate_by(
        members.join(balances, "borrower_identifier", "left"),
        ["group_id"],
        group_size="count(*)",
        group_balance=total("balance"),
    )
    return join_lookup(members, groups, ["group_id"], "inner")
