"""Jobs that run the operators on a directory of tables with production settings.

The directory contains ``<table>.parquet`` for ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortgage_risk.llm.decontamination import find_leaks
from mortgage_risk.llm.jaccard_join import JaccardJoin
from mortgage_risk.llm.language_model import BloomLanguageModel
from mortgage_risk.llm.license_scan import read_templates, scan_licenses
from mortgage_risk.llm.license_templates import TEMPLATES
from mortgage_risk.llm.line_dedup import drop_site_boilerplate
from mortgage_risk.llm.multi_index import search_by_dimension
from mortgage_risk.llm.packing import pack_best_fit
from mortgage_risk.llm.page_differencing import extract_main_text
from mortgage_risk.llm.quality import QualityClassifier, text_statistics
from mortgage_risk.llm.substring_dedup import remove_repeated_passages
from mortgage_risk.llm.tokenization import tokenize_into_pieces
from mortgage_risk.llm.vector_codes import ProductQuantizer
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
)
from mortgage_risk.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> str:
    """Return a deterministic SQL predicate that holds out one in ``n_folds`` documents from training."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> 2)"


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` features used by the quality classifier."""
    return docs.select(
        "doc_id", text_statistics(docs["text"].cast("string")).alias("statistics")
    )


def _training_labels(labels: DataFrame) -> DataFrame:
    return select_columns(
        labels.filter(f"NOT {_is_held_out(4)}"), "doc_id", label="quality"
    )


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a classifier for ``labels.quality`` on the 75% training split."""
    return QualityClassifier.fit(statistics.join(_training_labels(labels), "doc_id"))


def fit_quality_from_text(
    docs: DataFrame, labels: DataFrame, broadcast_ids: int = 1_000_000
) -> QualityClassifier:
    """Run ``fit_quality`` on raw text, for callers that do not need to reuse the statistics.

    With up to ``broadcast_ids`` training labels, their IDs are broadcast so that statistics are
    computed only for those documents. With more, statistics are computed for all documents. Either
    way, every training label is used and no text is shuffled.
    """
    training_ids_df = _training_labels(labels).select("doc_id")
    if training_ids_df.count() <= broadcast_ids:
        docs = docs.join(F.broadcast(training_ids_df), "doc_id", "left_semi")
    # Computing features and fitting in one task would start a second, long-lived Python worker per core.
    return fit_quality(materialize(document_statistics(docs)), labels)


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark items. Each is a single text whose ending ``find_leaks`` treats as the answer."""
    items_df = read_table(spark, data_dir, "benchmark")
    return select_columns(items_df, "item_id", question="text", answer="string(NULL)")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit in a training sequence.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in a packed sequence, with a checksum of its token IDs."""
    pieces_df = derive_columns(
        tokenize_documents(docs, tokenizer_dir), ids_crc32="crc32(ids)"
    )
    return pack_best_fit(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token training sequences using best-fit bin packing."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Bloom filter language model trained on 6/7 of the documents.

    Both the counts and the smoothing selection use the full training split.
    """
    docs = read_table(spark, data_dir, "documents")
    training_df = docs.filter(f"NOT {_is_held_out(7)}")
    model = BloomLanguageModel.train(training_df)
    return model.score(docs, model.best_smoothing(training_df)).selectExpr(
        "doc_id",
        f"{_is_held_out(7)} AS held_out",
        "n_tokens",
        "n_known",
        f"bigint({model.totals.tokens}) AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_by_dimension(vectors, vectors.filter("vec_id % 100 = 0"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 10% of a source's documents."""
    docs = read_table(spark, data_dir, "documents")
    return drop_site_boilerplate(docs.select("doc_id", "source", "text"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items leaked in each document, listing question-only leaks separately."""
    docs = read_table(spark, data_dir, "documents")
    leaks_df = find_leaks(docs, load_benchmark_items(spark, data_dir))
    return aggregate_by(
        leaks_df.unionByName(docs.select("doc_id"), allowMissingColumns=True),
        ["doc_id"],
        contaminated="count_if(answer_leaked) > 0",
        item_ids="sort_array(collect_set(item_id) FILTER (WHERE answer_leaked))",
        question_only_ids="sort_array(collect_set(item_id) FILTER (WHERE NOT answer_leaked))",
        score="coalesce(max(score), 0)",
        question_overlap="coalesce(max(question_overlap), 0)",
        answer_overlap="coalesce(max(answer_overlap), 0)",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once and return a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text_expr = r"trim(regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' '))"
    digest_expr = f"sha2({normalized_text_expr}, 256) AS kept_sha256"
    return deduplicated_df.selectExpr("doc_id", "n_words", "n_removed", digest_expr)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a discriminant model trained on labelled documents."""
    statistics = materialize(
        document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = fit_quality(statistics, read_table(spark, data_dir, "labels"))
    scored_df = statistics.withColumn("score", model.score("statistics"))
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D)"
    return select_columns(
        scored_df,
        "doc_id",
        held_out=_is_held_out(4),
        score="score",
        predicted=prediction_expr,
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding with 16 codebooks of 64 entries and sum the error per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.train(
        vectors, parts=16, entries=64, rounds=2, scale=256
    )
    # Wrap the label in a struct to make the join null-safe.
    encoded_df = derive_columns(
        materialize(quantizer.encode(vectors, "label")), label="struct(label)"
    )
    label_errors_df = aggregate_by(encoded_df, ["label"], label_error="try_sum(error)")
    return select_columns(
        join_lookup(encoded_df, label_errors_df, ["label"], "inner"),
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        codebooks_sha256=f"'{quantizer.fingerprint()}'",
    )


def license_scan(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Label every document with its licences and locate exact matches of the three base licence names.

    ``template_dir`` may contain additional licence templates, each named ``<label>.txt``.
    """
    extra_templates = read_templates(spark, template_dir) if template_dir else ()
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), [*TEMPLATES, *extra_templates]
    )
    return select_columns(
        derive_columns(scanned_df, named="filter(spans, span -> span.exact)"),
        "doc_id",
        "n_words",
        n_base="bigint(size(named))",
        first_word="array_min(named.start)",
        last_word="array_max(named.start)",
        base_labels="array_join(sort_array(array_distinct(named.label)), ',')",
        labels="array_join(labels, ',')",
        score="score",
    )
