"""Python worker memory usage during and after text processing. All text is synthetic."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline as pipeline
from mortgage_risk.llm import decontamination, tokenization
from mortgage_risk.llm.arrays import in_chunks
from mortgage_risk.llm.jaccard_join import _shingle_keys
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

MB = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def resident_bytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


def test_freed_memory_is_released_to_os_after_batch():
    # Fragment the heap: live allocations sit between the freed blocks, so it cannot simply shrink.
    live_arrays = [np.ones(MB // 32, np.uint8) for _ in range(100 * 32)][::32]
    rss_before = resident_bytes()
    list(in_chunks([pa.record_batch({"text": ["one"]})]))
    assert rss_before - resident_bytes() > 70 * MB
    assert all(array.all() for array in live_arrays)


def test_shingling_peak_memory_is_bounded_by_output_size():
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, 2000) for n in range(360)),
            *EDGE_CASE_TEXTS,
        ]
    )
    tracemalloc.start()
    try:
        keys = _shingle_keys(texts, 5)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * keys.values.nbytes
    keys_per_text = [
        _shingle_keys(texts[i : i + 1], 5).values for i in range(len(texts))
    ]
    assert keys.per_text.tolist() == [len(text_keys) for text_keys in keys_per_text]
    assert np.array_equal(keys.values, np.concatenate(keys_per_text))


@pytest.mark.parametrize(
    ("module", "stage"),
    [
        (decontamination, pipeline.drop_benchmark_leaks),
        (tokenization, pipeline.pack_sequences),
    ],
    ids=["leaks", "packing"],
)
def test_stages_limit_arrow_batch_size(spark, data_root, monkeypatch, module, stage):
    def iter_chunks_with_size_check(batches, *args, **kwargs):
        for batch in batches:
            if batch.nbytes > 3 * MB:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from in_chunks([batch], *args, **kwargs)

    monkeypatch.setattr(module, "in_chunks", iter_chunks_with_size_check)
    text = generate_text(0, 2000)
    docs_df = table(spark, [(n, text) for n in range(800)])
    assert (
        stage(spark, docs_df, str(data_root / "sf0.001"))
        .select("doc_id")
        .distinct()
        .count()
        == 800
    )
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_long_text_conf_preserves_existing_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "16m")
    with pipeline.long_text_conf(session):
        assert session.conf.get(BATCH_SETTING) == "16m"
    assert session.conf.get(BATCH_SETTING) == "16m"
