"""Test each pipeline stage on synthetic and edge-case rows, and the full run on the sample tables."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from mortgage_risk.llm.queries import (
    TOKENIZER_FILE,
    decontamination,
    fit_quality_from_text,
    read_table,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, table, add_conflicting_columns
from tests.llm.test_packing import count_sequences

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXTRA_COLUMNS = ("score", "document", "page", "component_id")
LONG_TEXT = generate_text(0, 50_000)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def apply(spark, folder):
    def run_stage(stage, rows):
        docs_df = table(
            spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
        )
        result_df = stage(
            spark, add_conflicting_columns(docs_df, *EXTRA_COLUMNS), folder
        )
        assert stage is pipeline.pack_sequences or result_df.columns == [
            *docs_df.columns,
            *EXTRA_COLUMNS,
        ]
        return result_df

    return run_stage


def test_quality_stage_drops_low_quality_documents(spark, folder, apply):
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    good_text = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 1000")
        .first()
        .text
    )
    # Synthetic low-quality document: the same text in uppercase with exclamation marks.
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, good_text.upper().replace(" ", "!! ")),
    ]
    rows += [(3, None), (4, "")]
    retained_ids = [
        row.doc_id for row in apply(pipeline.keep_good_quality, rows).collect()
    ]
    assert [doc_id for doc_id in retained_ids if doc_id not in (3, 4)] == [1, 1, None]
    assert (3 in retained_ids) == (4 in retained_ids)


def test_quality_stage_keeps_all_rows_without_labels(spark, folder, tmp_path):
    docs_df = read_table(spark, folder, "documents")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, folder, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        pipeline.keep_good_quality(spark, docs_df, str(tmp_path)).count()
        == docs_df.count()
    )


def test_classifier_is_unchanged_when_labels_exceed_broadcast_threshold(spark, folder):
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    broadcast_model = fit_quality_from_text(docs_df, labels_df)
    shuffle_model = fit_quality_from_text(docs_df, labels_df, broadcast_ids=0)
    for broadcast_stats, shuffle_stats in (
        (broadcast_model.good, shuffle_model.good),
        (broadcast_model.junk, shuffle_model.junk),
    ):
        assert broadcast_stats.mean == pytest.approx(shuffle_stats.mean)
        assert broadcast_stats.log_weight == pytest.approx(shuffle_stats.log_weight)


def test_line_stage_drops_boilerplate_but_preserves_duplicate_documents(apply):
    rows = [
        (1, "menu\na"),
        (None, "bb\nmenu"),
        (3, f"menu\n{LONG_TEXT}"),
        (4, None),
        (5, ""),
    ]
    result_df = apply(pipeline.drop_boilerplate_lines, rows + [(6, "copy")] * 3)
    expected = [
        (1, "a", 1),
        (None, "bb", 2),
        (3, LONG_TEXT, len(LONG_TEXT)),
        (4, None, None),
        (5, "", 0),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_chars"), expected + [(6, "copy", 4)] * 3
    )


def test_deduplication_stage_keeps_one_document_per_cluster(apply):
    rows = [
        (3, LONG_TEXT),
        (2, f"{LONG_TEXT} more"),
        (4, LONG_TEXT),
        (5, "x"),
        (5, "x"),
        (None, "y"),
    ]
    result_df = apply(
        pipeline.drop_near_duplicates, [*rows, (6, None), (7, ""), (8, "")]
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [2, 5, 6, 7, 8]


def test_decontamination_stage_drops_documents_containing_benchmark_text(
    spark, folder, apply
):
    benchmark_text = read_table(spark, folder, "benchmark").first().text
    rows = [
        (1, f"{LONG_TEXT} {benchmark_text}"),
        (None, benchmark_text),
        (2, LONG_TEXT),
        (2, LONG_TEXT),
        (3, None),
        (4, ""),
    ]
    result_df = apply(pipeline.drop_benchmark_leaks, rows)
    assert sorted(row.doc_id for row in result_df.collect()) == [2, 2, 3, 4]


def test_packing_stage_assigns_every_row_to_a_sequence(apply):
    placements = apply(
        pipeline.pack_sequences, [(1, None), (None, ""), (2, " a" * 2048)] * 2
    ).collect()
    # Null and empty documents contain only the EOS token, so their CRC32 is that of four zero bytes.
    assert [row.ids_crc32 for row in placements if row.doc_id != 2] == [0x2144DF1C] * 4
    assert len(placements) == 8 and count_sequences(placements, 2048) == 3


@pytest.mark.parametrize(("name", "stage"), pipeline.STAGES, ids=dict(pipeline.STAGES))
def test_stage_handles_empty_input(apply, name, stage):
    assert apply(stage, []).collect() == []


def test_full_pipeline_outputs_only_clean_deduplicated_documents(
    spark, folder, tmp_path
):
    placements = pipeline.run(spark, folder, str(tmp_path)).collect()
    retained_ids = {row.doc_id for row in placements}
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    low_quality_df = (
        read_table(spark, folder, "labels").filter("quality = 0").select("doc_id")
    )
    excluded_df = low_quality_df.union(
        decontamination(spark, folder).filter("contaminated").select("doc_id")
    )
    assert retained_ids.isdisjoint(row.doc_id for row in excluded_df.collect())
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.6 * len(texts)
    )
    assert (
        count_sequences(placements, 2048)
        <= sum(row.length for row in placements) // 2048 + 2
    )

    output_tables = (
        read_table(spark, str(tmp_path), name).collect()
        for name in ("sequences", "documents")
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in next(output_tables)
    }
    token_ids_by_doc = defaultdict(list)
    for row in sorted(placements):
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1], False)
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {row.doc_id: row.text for row in next(output_tables)}
