"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns, including any extra ones. Empty input produces
empty output, and texts are processed in full regardless of length.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortgage_risk.llm.decontamination import find_leaks
from mortgage_risk.llm.jaccard_join import JaccardJoin
from mortgage_risk.llm.line_dedup import drop_site_boilerplate
from mortgage_risk.llm.packing import build_sequences
from mortgage_risk.llm.quality import text_statistics
from mortgage_risk.llm.queries import (
    QUALITY_THRESHOLD,
    load_benchmark_items,
    tokenize_documents,
    fit_quality_from_text,
    pack_documents,
    read_table,
)
from mortgage_risk.operators.relational import (
    derive_columns,
    select_columns,
    aggregate_by,
    first_row_per_key,
)
from mortgage_risk.session import long_text_conf
from mortgage_risk.sources.scratch import materialize_steps, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Rows are scored on their text only, and null text is treated as empty. Nothing is filtered
    out unless the labels include both positive and negative examples.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    with long_text_conf(spark):
        model = fit_quality_from_text(*training_tables)
    if not model.informed:
        return docs
    return docs.filter(
        model.score(text_statistics(F.col("text").cast("string"))) >= QUALITY_THRESHOLD
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. No rows are dropped.

    Duplicate documents count as one page, so they reach the deduplication stage intact. Null text
    stays null.
    """
    cleaned_df = drop_site_boilerplate(docs, copies_once=True, counts=False)
    return derive_columns(cleaned_df, n_chars="bigint(length(text))")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped. If an id has several rows, the one whose text sorts first is
    kept, with ties broken arbitrarily. Texts that are null or contain no words never match.
    """
    with long_text_conf(spark):
        components = JaccardJoin(docs).components()
    id_flags = aggregate_by(
        components,
        ["doc_id"],
        stays="any(doc_id = component_id)",
        repeated="count(*) > 1",
    )
    # Join only the ids with rows to drop. If they are few enough to broadcast, no text is shuffled.
    duplicate_ids = materialize(
        id_flags.filter("repeated OR NOT stays").drop("repeated")
    )
    keyed_df = select_columns(
        docs.filter("doc_id IS NOT NULL"), "doc_id", document="struct(*)"
    )
    deduped_df = keyed_df.join(duplicate_ids, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("stays")
    if not repeated_ids.isEmpty():
        repeated_df = keyed_df.join(repeated_ids, "doc_id", "left_semi")
        deduped_df = deduped_df.union(
            first_row_per_key(repeated_df, ["doc_id"], "document.text")
        )
    return deduped_df.select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain both the question and answer of a benchmark item in ``sf_dir``.

    Rows that share an id, including a null id, are kept or dropped together. Null and empty texts
    are kept.
    """
    with long_text_conf(spark):
        leaks_df = find_leaks(docs, load_benchmark_items(spark, sf_dir))
        leaked_ids = materialize(leaks_df.filter("answer_leaked").select("doc_id"))
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text counts as empty."""
    with long_text_conf(spark):
        return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Once a result is written, the previous result and the stage's temporary tables are released.
    Returns the position of every chunk. If ``output_dir`` is set, two new tables are written there:
    the cleaned ``documents`` that were packed, and the training ``sequences`` with their token ids.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    results = materialize_steps(read_table(spark, sf_dir, "documents"), steps)
    with long_text_conf(spark):
        *_, cleaned_df = islice(results, len(STAGES) - 1)
        if output_dir:
            cleaned_df.write.parquet(f"{output_dir}/documents.parquet")
        packed_df = next(results)
        if output_dir:
            tokenized_df = tokenize_documents(
                read_table(spark, output_dir, "documents")
            )
            build_sequences(packed_df, tokenized_df).write.parquet(
                f"{output_dir}/sequences.parquet"
            )
    return packed_df
