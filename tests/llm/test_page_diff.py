"""Tests for main text extraction from web pages. All pages and URLs are synthetic."""

import html
import random
import re
from functools import cache

from pyspark.sql.functions import lit

from roomtone.llm import queries
from roomtone.llm.page_diff import extract_main_text, shared_lines
from tests.llm.support import LONG_TEXT, prose, sample_table
from tests.support import assert_same_rows, make_df, get_physical_plan, rows


def pages(spark, data):
    pages_df = make_df(spark, data, "page_id bigint, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(["text", "host", "order", "block"], lit("extra"))
    )


def unmarked_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = [
        f"Welcome to {section}",
        *paragraphs[:1],
        "Tell a friend",
        *paragraphs[1:],
        "Bye",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_alignment_is_longest_common_subsequence():
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(1)
    for _ in range(300):
        lines, other_lines = (
            "".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(2)
        )
        shared = [
            line
            for line, is_shared in zip(
                lines, shared_lines(lines, other_lines), strict=True
            )
            if is_shared
        ]
        assert len(shared) == lcs_length(lines, other_lines) and re.search(
            ".*".join(shared), other_lines
        )


def test_diff_alone_removes_section_boilerplate_regardless_of_host_partitioning(spark):
    data, expected = [], []
    for page_id in range(300):
        section = ("news", "news-archive", "shop")[page_id % 3]
        article = [prose(page_id, 12), prose(-page_id - 1000, 12)]
        url = (
            f"{('http', 'https')[page_id % 2]}://Big.example/{section}/{page_id}?ref=x"
        )
        data.append((page_id, url, unmarked_page(section, *article)))
        expected.append((page_id, "\n\n".join(article), 3))

    single_block_df, multi_block_df = (
        extract_main_text(pages(spark, data), False, blocks) for blocks in (1, 12)
    )
    assert_same_rows(rows(multi_block_df, "page_id", "text", "shared_lines"), expected)
    assert (
        rows(multi_block_df)
        == rows(single_block_df)
        == rows(extract_main_text(pages(spark, data)))
    )
    assert (
        get_physical_plan(multi_block_df).count("Exchange") == 1
        and multi_block_df.rdd.getNumPartitions() > 8
    )


def test_markup_hints_override_diff(spark):
    def make_page(page_id):
        return f"""<title>Site</title><style>p {{}}</style><body class="has-sidebar">
            <header>Logo {page_id}</header><nav><li><a href=/>Home {page_id}</a></nav>
            <div class="cookie-notice">Cookies {page_id}</div><div>Loose advert {page_id}</div>
            <article><header><h1>Title {page_id}</h1><p>By someone {page_id}</header>
            <p>One <b>bo</b>ld&nbsp;&amp;\n plain<br>line {prose(page_id, 30)}<p>In both articles.
            <div>Print this page</div><div class="adSlot">Buy {page_id}</div>
            <script>"</p>"</script><!-- note --><p hidden>Unseen<form>Sign up {page_id}</form>
            <section id="comments"><article><p>First! {page_id}</article></section></article>
            <aside>More {page_id}</aside><footer>&copy; {page_id}</footer>"""

    data = [
        (page_id, f"http://a.example/{page_id}", make_page(page_id))
        for page_id in (1, 2)
    ]
    assert rows(extract_main_text(pages(spark, data)), "text") == [
        (f"Title {n}\n\nOne bold & plain line {prose(n, 30)}\n\nIn both articles.",)
        for n in (1, 2)
    ]


def test_handles_edge_case_pages(spark):
    duplicate_html = unmarked_page("news", prose(1, 40))
    full_text = f"Welcome to news\n\n{prose(1, 40)}\n\nTell a friend\n\nBye"
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (None, None, "no <i>markup", "no markup"),
        (3, "not a url", "<![bogus]><p>a < b</div></p></p>", "a < b"),
        (4, "http://b.example/", f"{'<div>' * 5000}{LONG_TEXT}", LONG_TEXT),
        (5, "http://c.example/1", duplicate_html, full_text),
        (5, "http://c.example/1", duplicate_html, full_text),
        (6, "http://d.example/1", duplicate_html, full_text),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        rows(result_df, "page_id", "url", "text"), [(*c[:2], c[3]) for c in cases]
    )
    assert rows(extract_main_text(pages(spark, []))) == []


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    expected = []
    for page_id, url, markup in sample_table(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    actual = rows(
        queries.page_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(actual, expected)
