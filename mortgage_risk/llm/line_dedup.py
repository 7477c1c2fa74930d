"""Remove boilerplate lines repeated across a site's pages, using only Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
)
from mortgage_risk.sources.scratch import materialize

_LINES_EXPR = r"split(page.text, '\n')"
# A 64-bit hash is enough: each line is only compared with its own site's few boilerplate lines.
_LINE_HASH_EXPR = r"xxhash64(btrim(line, ' \t\r'))"
_BLANK_HASH_EXPR = "xxhash64('')"
# Array lookups in Spark are linear scans, so each site's hashes are split into this many buckets.
_NUM_SLOTS = 256


def _find_boilerplate_keys(
    pages_df: DataFrame, ratio: float, min_pages: int, copies_once: bool
) -> DataFrame:
    """Return each site's boilerplate hashes by bucket, at most (mean lines per page) / ``ratio``."""
    # Add a blank line to every page as a sentinel, so its count is the site's total page count.
    hashes_expr = f"array_union(array({_BLANK_HASH_EXPR}), transform({_LINES_EXPR}, line -> {_LINE_HASH_EXPR}))"
    hashed_df = select_columns(
        pages_df,
        "site",
        copy="xxhash64(page.text)",
        keys=f"coalesce({hashes_expr}, array({_BLANK_HASH_EXPR}))",
    )
    lines_df = select_columns(
        hashed_df.distinct() if copies_once else hashed_df, "site", key="explode(keys)"
    )
    counts_df = aggregate_by(lines_df, ["site", "key"], pages="count(*)")
    frequent_df = materialize(counts_df.filter(f"pages >= {min_pages}"))
    totals_df = select_columns(
        frequent_df.filter(f"key = {_BLANK_HASH_EXPR}"), "site", total="pages"
    )
    candidates_df = join_lookup(
        frequent_df.filter(f"key <> {_BLANK_HASH_EXPR}"), totals_df, ["site"], "inner"
    )
    boilerplate_df = candidates_df.filter(F.col("pages") / F.col("total") > ratio)
    buckets_df = aggregate_by(
        boilerplate_df,
        ["site", f"pmod(key, {_NUM_SLOTS}) AS slot"],
        keys="collect_list(key)",
    )
    bucket_map_expr = "map_from_entries(collect_list(struct(slot, keys)))"
    return aggregate_by(buckets_df, ["site"], boilerplate=bucket_map_expr)


def drop_site_boilerplate(
    docs_df: DataFrame,
    host_col: str = "source",
    ratio: float = 0.1,
    min_pages: int = 3,
    copies_once: bool = False,
    counts: bool = True,
) -> DataFrame:
    """Drop each line of ``text`` that appears on more than ``ratio`` of its host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites are not emptied.
    Lines are counted once per page, ignoring leading and trailing spaces, tabs and carriage
    returns. Blank lines are kept. Every row counts as a page, including duplicates. With
    ``copies_once``, identical texts within a host count as one page, so a heavily duplicated
    article is not mistaken for boilerplate. Rows with a null host are treated as one site. A null
    text stays null and counts as a page.

    Returns all input rows and columns with the cleaned ``text``. With ``counts``, also adds
    ``n_lines`` and ``n_dropped``, overwriting existing columns with those names. Only hashes are
    counted, with map-side partial aggregation; the text is shuffled only if the boilerplate lookup
    table is too large to broadcast.
    """
    pages_df = docs_df.select(
        F.struct("*").alias("page"),
        F.coalesce(
            F.concat(F.lit("/"), F.col(host_col).cast("string")), F.lit("")
        ).alias("site"),
    )
    boilerplate_df = materialize(
        _find_boilerplate_keys(pages_df, ratio, min_pages, copies_once)
    )
    bucket_expr = f"try_element_at(boilerplate, pmod({_LINE_HASH_EXPR}, {_NUM_SLOTS}))"
    is_content_expr = f"array_contains({bucket_expr}, {_LINE_HASH_EXPR}) IS NOT TRUE"
    joined_df = join_lookup(pages_df, boilerplate_df, ["site"])
    cleaned_df = derive_columns(
        joined_df, lines=_LINES_EXPR, kept=f"filter(lines, line -> {is_content_expr})"
    )
    page = F.col("page").withField("text", F.array_join("kept", "\n"))
    if counts:
        n_lines, n_kept = (
            F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
        )
        page = page.withField("n_lines", n_lines).withField(
            "n_dropped", n_lines - n_kept
        )
    return cleaned_df.select(page.alias("page")).select("page.*")
