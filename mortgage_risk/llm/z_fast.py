"""A compacted trie stored as an edge table, with search and insertion implemented as joins.

Based on Belazzougui, Boldi and Vigna, "Dynamic Z-Fast Tries" (2010). A prefix is identified by its
``signature``. Each edge is a row with ``top``, the depth of its parent node, and ``path``, the
prefixes from that depth down to its child node. Edges are keyed by their *handle*: the prefix at
the edge's 2-fattest depth, the one with the most trailing zero bits. The exit edge for a key of
length n is then found in about log2(n) lookups, each a single join across all keys.

Keys have the same schema as edges, and start at a multiple of a power of two that bounds their
length.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    top_n_per_key,
)
from mortgage_risk.sources.scratch import iterate, materialize

# Maximum number of keys inserted per batch for each exit point and outgoing branch.
KEYS_PER_EXIT = 16

BOTTOM_DEPTH = "(top + size(path) - 1)"
PARENT_SIGNATURE = "path[0].signature"
NAME_SIGNATURE = "get(path, 1).signature"
EXTENT_SIGNATURE = "element_at(path, -1).signature"


def two_fattest(low: str, high: str) -> str:
    """Build SQL for the integer in ``(low, high]`` with the most trailing zero bits."""
    shift = f"length(bin({low} ^ {high})) - 1"
    return f"shiftleft(shiftright({high}, {shift}), {shift})"


def _signature_at(depth: str) -> str:
    return f"get(path, int({depth} - top)).signature"


def _slice_path(top: str, bottom: str) -> str:
    return f"slice(path, int({top} - top) + 1, int({bottom} - {top}) + 1)"


def find_exit_points(keys: DataFrame, edges: DataFrame, probes: int) -> DataFrame:
    """Find the ``depth`` of each key's longest prefix match in the trie using fat binary search.

    If that depth falls inside an edge, ``splits`` is the edge's name, i.e. its first prefix.
    """
    handles = select_columns(
        edges,
        handle=_signature_at(two_fattest("top", BOTTOM_DEPTH)),
        found=f"named_struct('name', {NAME_SIGNATURE}, 'extent', {EXTENT_SIGNATURE}, 'bottom', {BOTTOM_DEPTH})",
    )
    initial_hit = f"named_struct('name', binary(NULL), 'extent', {PARENT_SIGNATURE}, 'bottom', top)"
    search_state = select_columns(
        keys, "top", "path", hit=initial_hit, high=BOTTOM_DEPTH
    )
    for _ in range(probes):
        # Finished searches use their own extent as the join key to avoid skew on a single task.
        with_probe = derive_columns(
            search_state,
            probe=f"IF(hit.bottom < high, {two_fattest('hit.bottom', 'high')}, NULL)",
            handle=f"coalesce({_signature_at('probe')}, {EXTENT_SIGNATURE})",
        )
        search_state = select_columns(
            join_lookup(with_probe, handles, ["handle"], condition="probe IS NOT NULL"),
            "top",
            "path",
            hit="coalesce(found, hit)",
            high="IF(found IS NULL, coalesce(probe - 1, high), high)",
        )

    # The last edge hit is the exit edge, unless the key matches it fully and extends past it.
    extends_past_edge = (
        f"hit.bottom < {BOTTOM_DEPTH} AND {_signature_at('hit.bottom')} = hit.extent"
    )
    with_exit_name = derive_columns(
        search_state,
        name=f"IF({extends_past_edge}, {_signature_at('hit.bottom + 1')}, hit.name)",
    )
    edges_by_name = select_columns(
        edges, name=NAME_SIGNATURE, edge_top="top", held="path.signature"
    )
    joined = derive_columns(
        join_lookup(with_exit_name, edges_by_name, ["name"]),
        shared="array_size(array_intersect(held, path.signature))",
    )
    return select_columns(
        joined,
        "top",
        "path",
        depth="coalesce(edge_top + shared - 1, hit.bottom)",
        splits="IF(shared < size(held), name, NULL)",
    )


def _paths_to_edges(paths: DataFrame, bounds: str) -> DataFrame:
    """Split each path into edges between consecutive depths in ``bounds``."""
    with_bounds = derive_columns(
        paths, bounds=f"sort_array(array_distinct({bounds}))"
    ).filter("size(bounds) > 1")
    segments = with_bounds.selectExpr(
        "*", "explode(sequence(1, size(bounds) - 1)) AS piece"
    )
    top_depth = "bounds[piece - 1]"
    bottom_depth = "bounds[piece]"
    return select_columns(
        segments, top=top_depth, path=_slice_path(top_depth, bottom_depth)
    )


def _split_edges(edges: DataFrame, exit_points: DataFrame) -> DataFrame:
    """Insert a node wherever a key diverges from an edge or ends inside it."""
    mid_edge_exits = exit_points.filter("splits IS NOT NULL")
    split_depths = aggregate_by(
        mid_edge_exits, ["splits AS name"], cuts="collect_set(depth)"
    )
    joined = derive_columns(edges, name=NAME_SIGNATURE).join(
        split_depths, "name", "left"
    )
    return _paths_to_edges(
        joined, f"concat(array(top, {BOTTOM_DEPTH}), coalesce(cuts, array()))"
    )


def _build_new_edges(selected_keys: DataFrame) -> DataFrame:
    """Build the edges below each exit. A key adds only what earlier keys there do not cover."""
    suffixes_expr = f"collect_list({_slice_path('depth', BOTTOM_DEPTH)})"
    groups = aggregate_by(selected_keys, ("name", "depth"), rests=suffixes_expr)
    suffixes = groups.selectExpr(
        "depth AS top", "rests", "posexplode(rests) AS (place, path)"
    )
    branch_depth = "top + size(array_intersect(path.signature, other.signature)) - 1"
    with_branch_depths = derive_columns(
        suffixes,
        partings=f"transform(rests, other -> {branch_depth})",
        start="coalesce(array_max(slice(partings, 1, place)), top)",
    )
    return _paths_to_edges(
        with_branch_depths,
        "array_append(filter(partings, depth -> depth > start), start)",
    )


def _insert_batch(state: DataFrame, probes: int, keys_per_exit: int) -> DataFrame:
    """Locate all keys not yet ``placed`` and insert up to ``keys_per_exit`` at each exit."""
    edges = state.filter("placed").drop("placed")
    keys = state.filter("NOT placed")
    if edges.isEmpty():
        exit_points = derive_columns(keys, depth="top")
    else:
        exit_points = materialize(find_exit_points(keys, edges, probes))
        edges = _split_edges(edges, exit_points)
    unmatched_keys = exit_points.filter(f"depth < {BOTTOM_DEPTH}")
    unmatched_keys = derive_columns(
        unmatched_keys, name=_signature_at("depth + 1"), extent=EXTENT_SIGNATURE
    )
    selected_keys = top_n_per_key(
        unmatched_keys, ["name"], "extent", keys_per_exit, "rank"
    )
    pending_keys = unmatched_keys.join(selected_keys, "extent", "left_anti")
    updated_edges = derive_columns(
        edges.unionByName(_build_new_edges(selected_keys)), placed="TRUE"
    )
    return updated_edges.unionByName(
        select_columns(pending_keys, "top", "path", placed="FALSE")
    )


def insert(
    keys: DataFrame, edges: DataFrame, keys_per_exit: int = KEYS_PER_EXIT
) -> DataFrame:
    """Insert distinct keys and return the updated edges. Each key then ends at a node.

    Keys with the same exit point and branch share a longer prefix with each other than with the
    trie, and one such group may hold a third of all keys. Each batch inserts a few of them and
    retries the rest in the next batch. Selection is by signature, so it is effectively random, and
    each batch shrinks the largest group by a factor of about ``keys_per_exit``.
    """
    keys = materialize(keys)
    max_key_length = keys.selectExpr("max(size(path)) - 1").first()[0]
    if not max_key_length:
        return edges
    state = derive_columns(keys, placed="FALSE").unionByName(
        derive_columns(edges, placed="TRUE")
    )
    insert_step = partial(
        _insert_batch, probes=max_key_length.bit_length(), keys_per_exit=keys_per_exit
    )
    completed_states = (
        df for df in iterate(state, insert_step) if df.filter("NOT placed").isEmpty()
    )
    return next(completed_states).drop("placed")
