"""Tests for the suffix automaton and detection of verbatim, edited and named licenses."""

import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortgage_risk.llm import definitions, license_scan, queries
from mortgage_risk.llm.license_scan import ScanThresholds, read_templates, scan_licenses
from mortgage_risk.llm.license_templates import TEMPLATES, LicenseTemplate
from mortgage_risk.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows_equal, assert_tables_equal, plan_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)


def get_longest_template(label: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.label == label), key=len
    )


def run_license_scan(spark, texts, *options) -> list:
    return (
        scan_licenses(table(spark, enumerate(texts)), *options)
        .orderBy("doc_id")
        .collect()
    )


@settings(database=None, max_examples=400, deadline=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd"), st.integers(1, 4)
)
def test_automaton_finds_all_maximal_matches(sequences, stream, min_length):
    expected = []
    for sequence_id, sequence in enumerate(sequences):
        for end in range(1, len(stream) + 1):
            for stop in range(1, len(sequence) + 1):
                sizes = range(min(end, stop) + 1)
                length = max(
                    n
                    for n in sizes
                    if stream[end - n : end] == sequence[stop - n : stop]
                )
                is_extendable = stream[end : end + 1] == sequence[stop : stop + 1] != ""
                if length >= min(min_length, len(sequence)) and not is_extendable:
                    expected.append((end, length, sequence_id, stop))
    automaton = SuffixAutomaton(sequences, min_length)
    matches = list(automaton.matches(stream))
    assert sorted(matches) == sorted(expected)
    assert [match.end for match in matches] == sorted(match.end for match in matches)
    assert len(automaton) <= 2 * sum(map(len, sequences)) + 1


def test_distinguishes_each_template_from_similar_templates(spark):
    texts = [
        f"{generate_text(0, 9)} {template.text} {generate_text(1, 9)}"
        for template in TEMPLATES
    ]
    for template, row in zip(TEMPLATES, run_license_scan(spark, texts)):
        spans = [span for span in row.spans if span.exact == template.exact]
        assert spans == [(9, row.n_words - 9, template.label, template.exact, 1.0)]


def test_labels_edited_licenses_but_only_scores_fragments(spark):
    mit = get_longest_template("mit")
    bsd = get_longest_template("bsd-3-clause")
    commented = "\n".join(f" * {line.upper()}" for line in mit.splitlines())
    with_holder = bsd.replace("the copyright holder", "Example Widgets Limited")
    numbered = re.sub("Redistributions|Neither", r"7. \g<0>", with_holder)
    words = mit.split()
    reordered = " ".join(
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)[::-1]
    )
    with_gap = " ".join([*words[:45], generate_text(2, 31), *words[45:]])
    multi_license = f"{mit} {generate_text(3, 5)} {get_longest_template('isc')} {mit}"
    rows = run_license_scan(
        spark,
        [
            commented,
            numbered,
            reordered,
            with_gap,
            multi_license,
            generate_text(4, 500),
        ],
    )
    labels = [[span.label for span in row.spans] for row in rows]
    assert labels == [["mit"], ["bsd-3-clause"], [], [], ["mit", "isc", "mit"], []]
    assert 0.95 < rows[1].spans[0].coverage < 1
    words_before_gap = len(re.findall("[a-z]+", " ".join(words[:45]).lower()))
    assert (
        rows[5].score
        == 0
        < rows[2].score
        < rows[3].score
        == words_before_gap / rows[0].n_words
    )
    assert rows[4].labels == ["isc", "mit"]


def test_match_chain_counts_template_words_once_and_respects_thresholds(spark):
    templates = [LicenseTemplate("x", "a b c d e f g h i j")] * 2 + [
        LicenseTemplate("blank", "?!")
    ]
    texts = [
        "a b c d e c d e f g h",
        "a b c d - z z f g h i j",
        "a b c d z z z f g h i j",
        "a b",
    ]
    rows = run_license_scan(
        spark,
        texts,
        templates,
        ScanThresholds(min_match=3, max_gap=2, min_coverage=0.8),
    )
    assert [(row.spans, row.score) for row in rows] == [
        ([(0, 11, "x", False, 0.8)], 0.8),
        ([(0, 11, "x", False, 0.9)], 0.9),
        ([], 0.5),
        ([], 0.0),
    ]


def test_license_names_match_on_consecutive_words(spark, tmp_path):
    texts = [
        "MIT-License; mit_license\nmit\x7flicense",
        "the GNU Lesser General Public License or the Apache  License",
        "mit licenses, émit license, mit license, MİT LICENSE, general license",
    ]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.license_scan(spark, str(tmp_path)),
        [
            (0, 6, 3, 0, 4, "mit", "mit", 1.0),
            (1, 10, 2, 3, 8, "apache,gpl", "apache,gpl,lgpl", 1.0),
            (2, 9, 0, None, None, "", "", 0.0),
        ],
    )


def test_scans_long_text_across_chunk_boundaries(spark):
    padding_words = (license_scan._CHUNK_BYTES - 40) // 2
    [row] = run_license_scan(
        spark,
        [
            f"{'x ' * padding_words}{get_longest_template('isc')}{'y ' * 600_000}MIT license"
        ],
    )
    isc_span, name_span = row.spans
    assert (isc_span.start, isc_span.coverage, name_span.start) == (
        padding_words,
        1.0,
        isc_span.stop + 600_000,
    )
    assert row.n_words == name_span.stop


def test_returns_one_result_per_edge_case_row_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "MIT license")] * 2]
    docs = add_conflicting_columns(table(spark, rows), "spans", "labels", "score")
    word_lists = (
        re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        for text in EDGE_CASE_TEXTS
    )
    expected = [(n, len(words), [], 0.0) for n, words in enumerate(word_lists)]
    expected += [(None, 2, ["mit"], 1.0)] * 2
    assert_rows_equal(
        scan_licenses(docs).select("doc_id", "n_words", "labels", "score"), expected
    )
    assert scan_licenses(docs.limit(0)).collect() == []
    assert scan_licenses(docs, []).filter("score > 0").collect() == []
    assert "Exchange" not in plan_of(scan_licenses(docs))


def test_rejects_templates_exceeding_word_limit(spark):
    with pytest.raises(ValueError, match="template words"):
        scan_licenses(table(spark, []), [LicenseTemplate("x", "a " * 250_001)])


def test_distinguishes_versions_of_long_licenses_loaded_from_directory(spark, tmp_path):
    # Synthetic license terms that repeat one phrase in every clause, as long licenses do.
    clauses = [
        f"under the terms of this agreement {generate_text(seed, 20)}."
        for seed in range(200)
    ]
    v1_text = " ".join(clauses[:190])
    v2_text = " ".join(clauses[10:])
    template_dir = tmp_path / "templates"
    template_dir.mkdir()
    files = {
        "Own-1.0.txt": v1_text,
        "Own-2.0.txt": v2_text,
        "empty.txt": "",
        "notes.md": "no terms",
    }
    for name, text in files.items():
        (template_dir / name).write_text(text)
    assert read_templates(spark, str(template_dir)) == [
        LicenseTemplate("own-1.0", v1_text),
        LicenseTemplate("own-2.0", v2_text),
    ]

    texts = [
        v1_text,
        f"MIT license {v2_text.replace(clauses[99], 'Struck out.')}",
        clauses[50],
    ]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.license_scan(spark, str(tmp_path), str(template_dir))
    assert_rows_equal(
        result.select("doc_id", "labels"), enumerate(["own-1.0", "mit,own-2.0", ""])
    )

    (template_dir / "huge.txt").write_bytes(b"a" * license_scan.MAX_TEMPLATE_BYTES)
    with pytest.raises(ValueError, match="bytes of templates"):
        read_templates(spark, str(template_dir))


def test_job_matches_reference_sql_and_adds_labels(spark, sample_dir):
    result = queries.license_scan(spark, sample_dir).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(definitions.LICENSE_NAME_SCAN_SQL))
        texts = dict(
            connection.sql("SELECT doc_id, lower(text) FROM documents").fetchall()
        )
    assert_tables_equal(result.select(expected.column_names), expected)
    notice_patterns = {
        "cc-by-nc": r"cc\W+by\W+nc",
        "all-rights-reserved": r"all\W+rights\W+reserved",
    }
    for row in result.to_pylist():
        text = texts[row["doc_id"]]
        extra_labels = {
            label
            for label, pattern in notice_patterns.items()
            if re.search(pattern, text)
        }
        assert row["labels"] == ",".join(
            sorted(extra_labels | set(row["base_labels"].split(",")) - {""})
        )
