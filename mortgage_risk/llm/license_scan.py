"""Detection of licences named or quoted in documents, including modified wording.

All templates are compiled into one suffix automaton that is shipped to the executors. Each text is
scanned once, regardless of the number of templates. Long matches are then chained, in both text and
template order, into spans that cover a fraction of a template. No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from mortgage_risk.llm.arrays import in_chunks
from mortgage_risk.llm.license_templates import TEMPLATES, LicenseTemplate
from mortgage_risk.llm.suffix_automaton import Match, SuffixAutomaton
from mortgage_risk.operators.relational import derive_columns, select_columns

# The automaton uses about 1 KB of memory per template word in every Python worker.
MAX_TEMPLATE_WORDS = 250_000
MAX_TEMPLATE_BYTES = 16 * MAX_TEMPLATE_WORDS
# Approximate number of bytes tokenized at a time, to limit memory use.
_CHUNK_BYTES = 1 << 20
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_ASCII_NORMALIZATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "label": pa.string(),
        "exact": pa.bool_(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class ScanThresholds:
    """Thresholds for fuzzy template matching.

    Matches of at least ``min_match`` words are chained as long as neither the text nor the template
    skips more than ``max_gap`` words. The chain must cover ``min_coverage`` of the template's words.
    """

    min_match: int = 4
    max_gap: int = 30
    min_coverage: float = 0.85


class _MatchChain(NamedTuple):
    """Chained matches covering ``covered`` template words, from ``start`` to ``stop`` in the text."""

    covered: int
    start: int
    stop: int
    template: int
    template_stop: int


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield the normalized words of a UTF-8 text in chunks."""
    normalized = text.translate(_ASCII_NORMALIZATION_TABLE)
    start = 0
    while (stop := normalized.find(b" ", start + _CHUNK_BYTES)) >= 0:
        yield normalized[start:stop].split()
        start = stop
    yield normalized[start:].split()


class _LicenseScanner:
    """Matches texts against the templates within a task, using a suffix automaton."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], thresholds: ScanThresholds
    ):
        self._templates = sorted(set(templates))
        self._rules = thresholds
        texts = (template.text.encode() for template in self._templates)
        template_words = [
            list(chain.from_iterable(_iter_word_chunks(text))) for text in texts
        ]
        self._sizes = [len(words) for words in template_words]
        if sum(self._sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
            )
        self._automaton = SuffixAutomaton(template_words, thresholds.min_match)

    def _coverage(self, match_chain: _MatchChain) -> float:
        return match_chain.covered / self._sizes[match_chain.template]

    def _chains(self, matches: Iterable[Match]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match, counting overlapping words once."""
        max_gap = self._rules.max_gap
        chains_by_template = defaultdict(deque)
        for stop, length, template, template_stop in matches:
            best = _MatchChain(length, stop - length, stop, template, template_stop)
            if self._templates[template].exact:
                if length == self._sizes[template]:
                    yield best
                continue
            recent_chains = chains_by_template[template]
            while (
                recent_chains
                and recent_chains[0].stop < stop - self._sizes[template] - max_gap
            ):
                recent_chains.popleft()
            for previous in reversed(recent_chains):
                if previous.stop < stop - length - max_gap:
                    break
                min_offset, max_offset = sorted(
                    (stop - previous.stop, template_stop - previous.template_stop)
                )
                if min_offset > 0 and max_offset - length <= max_gap:
                    covered = previous.covered + min(length, min_offset)
                    best = max(
                        best, best._replace(covered=covered, start=previous.start)
                    )
            recent_chains.append(best)
            yield best

    def _best_apart(self, chains: Iterable[_MatchChain]) -> list[_MatchChain]:
        """Greedily select non-overlapping chains, ranked by matched minus missed template words."""

        def sort_key(match_chain: _MatchChain) -> tuple:
            return (
                self._sizes[match_chain.template] - 2 * match_chain.covered,
                match_chain.start,
                match_chain.template,
            )

        selected: list[_MatchChain] = []
        for match_chain in sorted(chains, key=sort_key):
            index = bisect_left(
                selected, match_chain.stop, key=lambda other: other.start
            )
            if not index or selected[index - 1].stop <= match_chain.start:
                selected.insert(index, match_chain)
        return selected

    def scan(self, text: bytes) -> dict:
        """Scan one text and return its ``n_words``, ``spans`` and ``score``."""
        n_words, score, exact_chains, fuzzy_chains = 0, 0.0, [], []

        def track_word_count(words: list[bytes]) -> list[bytes]:
            nonlocal n_words
            n_words += len(words)
            return words

        words = chain.from_iterable(map(track_word_count, _iter_word_chunks(text)))
        for match_chain in self._chains(self._automaton.matches(words)):
            score = max(score, self._coverage(match_chain))
            if self._coverage(match_chain) >= self._rules.min_coverage:
                (
                    exact_chains
                    if self._templates[match_chain.template].exact
                    else fuzzy_chains
                ).append(match_chain)
        spans = []
        for match_chain in (*exact_chains, *self._best_apart(fuzzy_chains)):
            label, _, is_exact = self._templates[match_chain.template]
            spans.append(
                (
                    match_chain.start,
                    match_chain.stop,
                    label,
                    is_exact,
                    self._coverage(match_chain),
                )
            )
        return {"n_words": n_words, "spans": sorted(spans), "score": score}


def read_templates(spark: SparkSession, directory: str) -> list[LicenseTemplate]:
    """Load a template from each UTF-8 ``<label>.txt`` file in a directory, e.g. SPDX licence texts.

    Labels are lowercased and empty files are skipped. The total file size is checked before any
    content is read, and ``ValueError`` is raised if it exceeds ``MAX_TEMPLATE_BYTES``.
    """
    files = spark.read.load(directory, "binaryFile", pathGlobFilter="*.txt")
    if (files.selectExpr("sum(length)").first()[0] or 0) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"{directory} holds more than {MAX_TEMPLATE_BYTES} bytes of templates"
        )
    label_expr = "lower(regexp_extract(path, '([^/]*)[.]txt$'))"
    rows = select_columns(files, "content", label=label_expr).collect()
    return sorted(
        LicenseTemplate(row.label, row.content.decode(errors="replace")) for row in rows
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    thresholds: ScanThresholds = ScanThresholds(),
) -> DataFrame:
    """Scan each document's full text for the templates. Reads ``doc_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Returns one row per input row, including duplicates and null ids, with:

    - ``n_words``;
    - ``spans``, sorted by position: each matched template's ``label``, whether it is ``exact``, its
      ``coverage``, and its zero-based word offsets ``start`` and ``stop`` (exclusive);
    - ``labels``, the distinct span labels, sorted;
    - ``score``, the highest coverage of any template, even if below the labelling threshold.

    A null text has no words. When two templates match the same words equally well, ties are broken
    by earliest start, then alphabetically. Texts of any length are processed in chunks, and matches
    can cross chunk boundaries. A template with no words never matches.
    """
    scanner = _LicenseScanner(templates, thresholds)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            rows = zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist())
            results = [
                {"doc_id": doc_id, **scanner.scan(text)} for doc_id, text in rows
            ]
            yield pa.RecordBatch.from_pylist(results, _SCAN_RESULT_SCHEMA)

    texts = select_columns(
        docs, doc_id="bigint(doc_id)", text="binary(coalesce(string(text), ''))"
    )
    scanned = texts.mapInArrow(scan_partition, from_arrow_schema(_SCAN_RESULT_SCHEMA))
    return derive_columns(scanned, labels="sort_array(array_distinct(spans.label))")
