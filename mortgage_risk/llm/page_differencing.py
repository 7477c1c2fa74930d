"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages with nearby URLs share a template, so lines that align with a neighbour's are removed.
Boilerplate that varies between pages (ads, teasers, comments) never aligns, and is detected from
the markup afterwards.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mortgage_risk.llm.arrays import in_chunks
from mortgage_risk.llm.html_lines import Line, read_lines
from mortgage_risk.operators.relational import (
    derive_columns,
    with_global_row_number,
    select_columns,
)

_PARSED_PAGE_SCHEMA = (
    "range bigint, own boolean, key binary, page_id bigint, url string, lines binary"
)
_OUTPUT_TYPES = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "text": pa.string(),
    "n_chars": pa.int64(),
    "n_shared_lines": pa.int64(),
    "n_other_lines": pa.int64(),
}
# Each page is compared with this many pages on either side.
_WINDOW_RADIUS = 2
_MIN_RANGE_PAGES = 64
_PAGES_PER_BATCH = 256
_HOST_EXPR = r"lower(regexp_extract(url, '^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)', 1))"
_PATH_EXPR = r"regexp_extract(url, '^(?:[^/?#]*//)?[^/?#]*([^#]*)', 1)"


class _Page(NamedTuple):
    row: dict
    site: tuple[int, bytes]
    path: bytes
    lines: list[Line]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence (LCS) length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for symbol in left:
        np.maximum.accumulate(
            np.where(right == symbol, row[:-1] + 1, row[1:]), out=row[1:]
        )
    return row


def _align(left: np.ndarray, right: np.ndarray) -> list[bool]:
    """Return a mask of the LCS items in ``left``, using Hirschberg's linear-memory algorithm."""
    if len(left) <= 1 or len(right) == 0:
        return [symbol in right for symbol in left]
    if np.array_equal(left, right):
        return [True] * len(left)
    head = left[: len(left) // 2]
    tail = left[len(left) // 2 :]
    lengths = (
        _lcs_prefix_lengths(head, right)
        + _lcs_prefix_lengths(tail[::-1], right[::-1])[::-1]
    )
    split_index = lengths.argmax()
    return _align(head, right[:split_index]) + _align(tail, right[split_index:])


def lcs_indices(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    codes = {item: code for code, item in enumerate(set(left).intersection(right))}
    indices = [i for i, item in enumerate(left) if item in codes]
    left_codes, right_codes = (
        [codes[item] for item in side if item in codes] for side in (left, right)
    )
    if left_codes == right_codes:
        return set(indices)
    return {
        i
        for i, is_match in zip(
            indices, _align(np.array(left_codes), np.array(right_codes))
        )
        if is_match
    }


def _count_chars(lines: Sequence[Line], indices: Iterable[int]) -> int:
    return sum(len(lines[i].text) for i in indices)


def _find_template_lines(
    lines: Sequence[Line], neighbours: Iterable[Sequence[Line]]
) -> set[int]:
    """Return the indices of site template lines, found by aligning the page with its neighbours."""
    page_texts = [line.text for line in lines]
    neighbour_texts = (
        [line.text for line in neighbour] for neighbour in neighbours if neighbour
    )
    alignments = [lcs_indices(page_texts, texts) for texts in neighbour_texts]
    if not alignments:
        return set()
    # Ignore duplicates of the article: neighbours matching most of the content not common to all.
    content_indices = {i for i, line in enumerate(lines) if not line.furniture}
    content_indices -= set.intersection(*alignments)
    alignments = [
        matches
        for matches in alignments
        if 2 * _count_chars(lines, matches & content_indices)
        < _count_chars(lines, content_indices)
    ]
    shared_indices = set().union(*alignments)

    unique_indices = defaultdict(list)
    for i, line in enumerate(lines):
        if i not in shared_indices:
            unique_indices[line.container, line.style].append(i)

    def is_article_line(index: int) -> bool:
        """Check whether a shared line is article content.

        Two articles may contain the same sentence, in which case it appears among their unique
        paragraphs.
        """
        line = lines[index]
        siblings = unique_indices.get((line.container, line.style))
        if not siblings or line.furniture:
            return line.headline and line.in_article
        in_all_neighbours = all(index in matches for matches in alignments)
        return (
            line.in_article
            or siblings[0] < index < siblings[-1]
            or not in_all_neighbours
        )

    return {i for i in shared_indices if not is_article_line(i)}


def _article_distance(body: Sequence[Line]) -> int:
    """Return the distance from the headline to the article's container.

    The container is the headline's ``<article>``, or else its smallest ancestor that holds a third
    of the text.
    """
    remaining_chars = sum(len(line.text) for line in body) / 3
    for line in sorted(body, key=lambda line: line.distance):
        remaining_chars -= len(line.text)
        if line.distance == 0 or remaining_chars <= 0:
            return line.distance
    return 0


def _filter_article_lines(lines: Sequence[Line]) -> list[Line]:
    """Filter a page's non-template lines, dropping those its markup separates from the article."""
    lines = [line for line in lines if not line.furniture]
    prose_groups = {(line.container, line.style) for line in lines if not line.links}
    lines = [
        line
        for line in lines
        if line.headline or (line.container, line.style) in prose_groups
    ]
    if all(line.in_article for line in lines if line.headline):
        lines = [line for line in lines if line.in_article] or lines
    body = [line for line in lines if not line.headline]
    max_distance = _article_distance(body)
    # Later sections of the article use the same markup as the first.
    styles = {line.style for line in body if 0 < line.distance <= max_distance}
    return [
        line for line in lines if line.distance <= max_distance + (line.style in styles)
    ]


def extract_page_text(
    lines: Sequence[Line], neighbours: Iterable[Sequence[Line]]
) -> dict:
    """Return a page's ``text`` and the number of lines removed by diffing and by markup rules."""
    template_indices = _find_template_lines(lines, neighbours)
    article_lines = _filter_article_lines(
        [line for i, line in enumerate(lines) if i not in template_indices]
    )
    text = "\n".join(line.text for line in article_lines)
    return {
        "text": text,
        "n_chars": len(text),
        "n_shared_lines": len(template_indices),
        "n_other_lines": len(lines) - len(template_indices) - len(article_lines),
    }


def _parse_pages(
    pages: pa.RecordBatch, boundaries: Sequence[Sequence[bytes]]
) -> pa.RecordBatch:
    """Parse pages into lines, emitting each to its own range and any adjacent range that needs it."""
    compress = zstandard.ZstdCompressor(level=1).compress
    records = []
    html_docs = pages["html"].fill_null("").cast(pa.binary()).to_pylist()
    for i, (key, html) in enumerate(zip(pages["key"].to_pylist(), html_docs)):
        lines = read_lines(
            html.decode(errors="replace"), key.partition(b"\0")[0].decode()
        )
        compressed = compress(json.dumps(lines, ensure_ascii=False).encode())
        range_id = bisect_right(
            boundaries, key, key=lambda boundary: boundary[_WINDOW_RADIUS]
        )
        records.append((i, range_id, True, compressed))
        if range_id > 0 and key <= boundaries[range_id - 1][-1]:
            records.append((i, range_id - 1, False, compressed))
        if range_id < len(boundaries) and key >= boundaries[range_id][0]:
            records.append((i, range_id + 1, False, compressed))
    row_indices, range_ids, is_primary, compressed = map(pa.array, zip(*records))
    passthrough_columns = {
        name: pages[name].take(row_indices) for name in ("key", "page_id", "url")
    }
    return pa.record_batch(
        {
            "range": range_ids,
            "own": is_primary,
            **passthrough_columns,
            "lines": compressed,
        }
    )


def _deserialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk in in_chunks(batches, "lines"):
        for row in chunk.to_pylist():
            host, path, _ = row["key"].split(b"\0", 2)
            lines = list(map(Line._make, json.loads(decompress(row["lines"]))))
            yield _Page(row, (row["range"], host), path, lines)


def _diff_neighbouring_pages(pages: Iterator[_Page]) -> Iterator[dict]:
    """Diff pages over a sliding window in URL order, holding only the window in memory."""
    window = deque([None] * (2 * _WINDOW_RADIUS), maxlen=2 * _WINDOW_RADIUS + 1)
    for next_page in chain(pages, [None] * _WINDOW_RADIUS):
        window.append(next_page)
        if (page := window[_WINDOW_RADIUS]) and page.row["own"]:
            neighbours = [
                other.lines
                for other in window
                if other
                and page.site[1]
                and other.site == page.site
                and other.path != page.path
            ]
            yield page.row | extract_page_text(page.lines, neighbours)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = _diff_neighbouring_pages(_deserialize_pages(batches))
    while rows := list(islice(records, _PAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_OUTPUT_TYPES))


def _range_boundaries(keys_df: DataFrame) -> list[list[bytes]]:
    """Return the keys around each boundary of equal-sized page ranges, four ranges per partition."""
    numbered_df = with_global_row_number(keys_df.distinct(), ["key"], "position")
    n_pages = numbered_df.count()
    n_partitions = keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    range_size = max(n_pages // (4 * int(n_partitions)), _MIN_RANGE_PAGES)
    width = 2 * _WINDOW_RADIUS
    boundary_df = numbered_df.where(
        f"position > {_WINDOW_RADIUS} AND (position + {_WINDOW_RADIUS - 1}) % {range_size} < {width}"
    )
    boundary_keys = sorted(bytes(row.key) for row in boundary_df.collect())
    return [
        boundary_keys[start : start + width]
        for start in range(0, len(boundary_keys) - _WINDOW_RADIUS, width)
    ]


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract each page's article text, removing the site template, ads, forms and comments.

    Each page's lines are aligned by longest common subsequence with those of the two preceding and
    two following pages on its host, ordered by path, and shared lines are removed. Neighbours that
    are empty, or have the same path or the same article, are ignored. A shared sentence among the
    article's unique paragraphs is kept. Within the article, markup rules remove only unambiguously
    labelled boilerplate; anything else is removed only if it also appears on a neighbour. Blocks
    are joined with a single newline.

    Reads ``page_id``, ``url`` and ``html``. Returns one row per input row, including duplicates:
    ``page_id``, ``url``, ``text``, ``n_chars``, ``n_shared_lines`` (removed by diffing) and
    ``n_other_lines`` (removed by markup rules). Null or empty HTML produces empty text. A page that
    has no host, or is its host's only page, is filtered by markup alone. Identical URLs are ordered
    by id.

    Pages are parsed once, and only their compressed lines are shuffled. They are range-partitioned
    by URL regardless of host, and pages near a boundary are replicated to the adjacent range, so a
    large host is spread over many tasks and the boundaries do not affect the result.
    """
    key_parts = ", ".join(
        f"coalesce({part}, '')" for part in (_HOST_EXPR, _PATH_EXPR, "string(page_id)")
    )
    typed_df = select_columns(
        pages_df,
        page_id="bigint(page_id)",
        url="make_valid_utf8(url)",
        html="string(html)",
    )
    keyed_df = derive_columns(typed_df, key=f"binary(concat_ws(char(0), {key_parts}))")
    boundaries_broadcast = pages_df.sparkSession.sparkContext.broadcast(
        _range_boundaries(keyed_df.select("key"))
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _parse_pages(chunk, boundaries_broadcast.value)
            for chunk in in_chunks(batches, "html")
        )

    partitioned_df = keyed_df.mapInArrow(
        parse_partition, _PARSED_PAGE_SCHEMA
    ).repartition("range")
    sorted_df = partitioned_df.sortWithinPartitions("range", "key")
    return sorted_df.mapInArrow(
        _extract_text_batches, from_arrow_schema(pa.schema(_OUTPUT_TYPES))
    )
