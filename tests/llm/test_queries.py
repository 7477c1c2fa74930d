"""Test the Spark jobs against their reference SQL definitions."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mortgage_risk.llm import definitions, queries
from mortgage_risk.llm.language_model import BloomLanguageModel
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.jaccard_join, definitions.JACCARD_COMPONENTS_SQL),
        (queries.line_dedup, definitions.LINE_DEDUP_SQL),
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL),
    ],
    ids=["jaccard_join", "line_dedup", "substring_dedup"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_tables_equal(
            job(spark, sample_dir).toArrow(), pa.table(connection.sql(sql))
        )


def test_language_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.lm_scoring(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    n_train_tokens = sum(row.n_tokens for row in rows if not row.held_out)
    assert {row.train_tokens for row in rows} == {n_train_tokens}
    held_out = [row for row in rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_smoothing_is_tuned_on_all_training_documents(spark, tmp_path, monkeypatch):
    doc_ids = range(60)
    texts = [f"word{doc_id % 5} and word{doc_id % 3}" for doc_id in doc_ids]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
    )
    tuning_ids = []
    original_best_smoothing = BloomLanguageModel.best_smoothing

    def spy_best_smoothing(model, docs):
        tuning_ids.extend(row.doc_id for row in docs.collect())
        return original_best_smoothing(model, docs)

    monkeypatch.setattr(BloomLanguageModel, "best_smoothing", spy_best_smoothing)
    assert queries.lm_scoring(spark, str(tmp_path)).count() == len(doc_ids)
    assert sorted(tuning_ids) == [
        doc_id for doc_id in doc_ids if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
