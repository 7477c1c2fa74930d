"""Tests for article extraction, using synthetic web pages with known main text."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortgage_risk.llm.html_lines import read_lines
from mortgage_risk.llm.page_differencing import (
    lcs_indices,
    extract_main_text,
    extract_page_text,
)
from mortgage_risk.llm.queries import html_extraction, read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, table, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_unstructured_page(*paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article text."""
    return "".join(
        f"<p>{text}" for text in ("Home and away", *paragraphs, "Small print " * 9)
    )


def extract(html, *neighbours):
    return extract_page_text(read_lines(html), map(read_lines, neighbours))["text"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n b&amp;c&#233;<b>d</b> <p><b>e<br>f<p>g", "a b&céd\ne\nf\ng"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a < b',
            "a < b",
        ),
        (
            '<nav>n</nav><p>a<span class="ad">b</span><p hidden>h<form>f</form><aside>s',
            "a",
        ),
        ('<div id="cookieNotice">c</div><div class="has-sidebar lead">a</div>', "a"),
        (
            "<header><h1>site</h1></header><article><header><h1>h</h1>by</header><p>a",
            "h\na",
        ),
        ("<article><div><h1>h</h1><p>lead</div><div>z</div></article>x", "h\nlead\nz"),
        (
            '<form><h1>h</h1><p>a <a href="/">link</a></p><ul><li><a href="/">m</a>',
            "h\na link",
        ),
        (
            '<div><h1>h</h1><p>story</div><div class="x"><p>stray</div><p id="reply">c',
            "h\nstory",
        ),
        (
            "<section><h1>h</h1><p>one</section><section><p>two</section>x",
            "h\none\ntwo",
        ),
        (
            "<main><article><h1>h</h1><p>a</article><div>a long unmarked remark</div>",
            "h\na",
        ),
        (
            '<title>h | site</title><div class="post-header"><h1>h</h1>by</div><p>story',
            "h\nstory",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>", "a\nb\nc\nd\ne"),
        ("<div>" * 20_000 + "deep<![bad]>&#" + "9" * 5000 + ";", "deep�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_page_without_neighbours(html, text):
    assert extract(html) == text


def test_removes_shared_boilerplate_but_keeps_shared_quotes():
    page = make_unstructured_page("first words", "a saying", "last words")
    assert (
        extract(page, make_unstructured_page("x", "a saying", "y"))
        == "first words\na saying\nlast words"
    )
    # A paragraph at the article boundary is removed only if every neighbour contains it.
    boundary_page = make_unstructured_page("a saying", "words of its own")
    assert (
        extract(
            boundary_page,
            make_unstructured_page("a saying", "x"),
            make_unstructured_page("y"),
        )
        == "a saying\nwords of its own"
    )
    make_article = (
        "<article><h1>{0}</h1><p>{0} text</p><div>Tell a friend</div></article>".format
    )
    assert extract(make_article("one"), make_article("two")) == "one\none text"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            '<p>It closed at <span class="share-price">42 EUR</span>.',
            "It closed at 42 EUR.",
        ),
        ('<section id="side-effects"><p>Nausea</section>', "Nausea"),
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ('<ul><li><a href="https://journal.example/7">A study</a></ul>', "A study"),
        (
            '<ul><li><a href="https://www.own.example/7">More</a><li><a href="/8">More</a></ul>',
            "",
        ),
        ('<div class="share-buttons">x</div><div class="postComment big">y</div>', ""),
        ('<div id="related">x</div><div class="ad-leaderboard">y</div>', ""),
    ],
    ids=lambda value: value[:24],
)
def test_removes_only_unambiguous_boilerplate_inside_article(html, text):
    lines = read_lines(
        f"<article><h1>h</h1><p>{generate_text(0, 9)}</p>{html}</article>",
        "own.example",
    )
    assert (
        extract_page_text(lines, [])["text"]
        == f"h\n{generate_text(0, 9)}\n{text}".strip()
    )


def test_job_removes_ambiguous_block_only_when_shared_with_neighbours(spark, tmp_path):
    share_prompt = "Pass it on"
    make_page = f'<article><h1>{{}}</h1><p>{{}}</p><div class="share-love">{share_prompt}</div></article>'.format
    rows = [
        (n, f"http://{host}/{n}", make_page(n, generate_text(n, 9)))
        for n, host in enumerate("aab")
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    texts_df = html_extraction(spark, str(tmp_path)).select("page_id", "text")
    assert_rows_equal(
        texts_df,
        [
            (n, f"{n}\n{generate_text(n, 9)}" + f"\n{share_prompt}" * (n == 2))
            for n in range(3)
        ],
    )


def test_job_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_expected_text(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (
            " ".join(unescape(re.sub("</?b>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table(spark, sample_dir, "pages").collect()
    texts_df = html_extraction(spark, sample_dir).select("page_id", "text")
    assert_rows_equal(
        texts_df, [(page.page_id, extract_expected_text(page.html)) for page in pages]
    )


def test_ignores_neighbours_that_duplicate_the_article():
    page = make_unstructured_page("the whole story", "a")
    near_duplicate = make_unstructured_page("the whole story", "b")
    assert (
        extract(page, near_duplicate, page, make_unstructured_page("other"))
        == "the whole story\na"
    )
    assert extract("<p>only this", "<p>only this") == "only this"


@settings(database=None, deadline=None)
@given(st.text("abcd", max_size=14), st.text("abcd", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for index, right_char in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_char == right_char
                else max(prev_row[index + 1], row[-1])
            )
    indices = lcs_indices(left, right)
    right_iter = iter(right)
    assert len(indices) == row[-1] and all(
        left[index] in right_iter for index in sorted(indices)
    )


def test_compares_pages_with_nearest_urls_across_range_partitions(spark):
    # Each template appears on only two pages, so a page not compared with its pair keeps its menu.
    cases = [
        (
            f"{origin}/{pair:03}/{page}",
            f"<div>menu {pair}</div>{make_unstructured_page(text)}",
            text,
        )
        for pair in range(150)
        for page, origin in enumerate(["https://Big.example:443", "http://big.example"])
        for text in [generate_text(2 * pair + page, 12)]
    ]
    long_page_paragraphs = [generate_text(seed, 6) for seed in range(20_000)]
    cases += [
        (
            "http://long.example/a",
            make_unstructured_page(*long_page_paragraphs),
            "\n".join(long_page_paragraphs),
        ),
        ("http://long.example/b", make_unstructured_page("short"), "short"),
        ("http://long.example/c", None, ""),
        ("http://other.example/", "<p>Home and away<p>alone", "Home and away\nalone"),
        (None, "<p>shared<p>\U0001f600", "shared\n\U0001f600"),
        (None, "<p>shared<p>more", "shared\nmore"),
        ("", "", ""),
    ]
    rows = [(index or None, *case) for index, case in enumerate(cases)]
    rows.append(rows[5])
    pages_df = add_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA), "key", "text", "range"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_rows_equal(
        [row[:4] for row in extract_main_text(pages_df).collect()], expected
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
