"""Tests for per-site boilerplate removal, using handwritten cases and a Python reference."""

import random
from collections import Counter

import pytest

from mortgage_risk.llm.line_dedup import drop_site_boilerplate
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

PAGES_SCHEMA = "doc_id bigint, source string, text string"


def test_drops_line_only_when_site_frequency_exceeds_ratio(spark):
    long_text = "\n".join(generate_text(seed, 5) for seed in range(20_000))
    cases = [
        ("a", "menu\nfirst\n\nhalf", "first\n\nhalf", 4, 1),
        ("a", " menu\r\nhalf\nhalf\n\nmenu", "half\nhalf\n", 5, 2),
        ("a", f"{long_text}\n\nmenu", f"{long_text}\n", 20_002, 1),
        ("a", None, None, 0, 0),
        ("b", "menu\nalone", "menu\nalone", 2, 0),
        (None, "cookies", "", 1, 1),
        (None, "cookies\nCookies", "Cookies", 2, 1),
        ("", "cookies", "cookies", 1, 0),
        ("", "", "", 1, 0),
    ]
    rows = [(doc_id or None, *case) for doc_id, case in enumerate(cases)]
    docs = add_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA), "page", "site", "a.b"
    )
    cleaned = drop_site_boilerplate(docs, ratio=0.5, min_pages=2)
    assert_rows_equal(
        cleaned, [(*row[:2], row[3], *["extra"] * 3, *row[4:]) for row in rows]
    )


def test_duplicate_pages_count_separately_unless_copies_once_is_set(spark):
    docs = table(spark, [(1, "a", "story")] * 3 + [(2, "a", "other")], PAGES_SCHEMA)
    default_result = drop_site_boilerplate(add_conflicting_columns(docs, "n_lines"))
    assert_rows_equal(
        default_result, [(1, "a", "", 1, 1)] * 3 + [(2, "a", "other", 1, 0)]
    )
    assert_rows_equal(
        drop_site_boilerplate(docs, copies_once=True, counts=False), docs.collect()
    )


def test_drops_long_template_from_small_site(spark):
    template = "\n".join(f"entry {i}" for i in range(60_000))
    docs = table(
        spark,
        [(page, "a", f"{template}\npage {page}") for page in range(3)],
        PAGES_SCHEMA,
    )
    expected = [(page, "a", f"page {page}", 60_001, 60_000) for page in range(3)]
    assert_rows_equal(drop_site_boilerplate(docs), expected)


@pytest.mark.parametrize("copies_once", [False, True])
def test_matches_python_reference(spark, copies_once):
    rng = random.Random(0)

    def generate_line():
        line = f"line {int(rng.paretovariate(0.5))}"
        return rng.choice(
            [line, line, line.upper(), f" {line}\r", f"\t{line}", "", " "]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, *["a much copied story"] * 100]
    sites = rng.choices(["hot", "b", "", None, "tiny"], [30, 10, 5, 5, 1], k=len(texts))
    pages = set(zip(sites, texts)) if copies_once else list(zip(sites, texts))
    pages_per_site = Counter(site for site, _ in pages)
    pages_per_line = Counter()
    for site, text in pages:
        pages_per_line.update(
            {(site, line.strip(" \t\r")) for line in (text or "").split("\n")}
        )

    def should_keep(site, line):
        count = pages_per_line[site, line.strip(" \t\r")]
        return (
            not line.strip(" \t\r") or count < 3 or 10 * count <= pages_per_site[site]
        )

    rows = list(zip(range(len(texts)), sites, texts))
    expected = [
        (
            doc_id,
            site,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(site, line)),
        )
        for doc_id, site, text in rows
    ]
    assert expected != rows
    docs = table(spark, rows, PAGES_SCHEMA)
    assert_rows_equal(
        drop_site_boilerplate(docs, copies_once=copies_once, counts=False), expected
    )


def test_empty_input(spark):
    assert drop_site_boilerplate(table(spark, [], PAGES_SCHEMA)).collect() == []
