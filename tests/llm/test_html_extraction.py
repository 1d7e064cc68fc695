import html
import random
import re

import pytest

from linkrank.llm import html_extraction, queries
from linkrank.llm.html_blocks import ARTICLE, PLAIN, read_blocks
from linkrank.llm.html_extraction import (
    RepeatThreshold,
    TemplateRules,
    extract_main_text,
)
from linkrank.session import local_table
from tests.llm.support import (
    collect_by_id,
    generate_text,
    collect_records,
    read_sample_column,
)


def pages(spark, rows):
    return local_table(spark, rows, "page_id long, url string, html string")


def make_non_semantic_html(*blocks: str) -> str:
    """Build an HTML page that wraps each block in a plain ``<div>``, with no semantic markup."""
    return (
        "<html><body>"
        + "".join(f"<div>{block}</div>" for block in blocks)
        + "</body></html>"
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    sample_dir = data_dir / "sf0.1"
    actual_df = queries.html_main_text(spark, str(sample_dir))
    articles = {
        page_id: extract_article(page)
        for page_id, page in read_sample_column(sample_dir, "pages", "html").items()
    }
    assert collect_by_id(actual_df, "text", "n_chars", key="page_id") == {
        page_id: (text, len(text)) for page_id, text in articles.items()
    }


def test_detects_per_host_template_from_repetition_alone(spark):
    header = generate_text("top", 12)
    middle = generate_text("inner", 12)
    footer = generate_text("bottom", 20)
    rows = [
        (
            n,
            f"https://a.example/{n}",
            make_non_semantic_html(
                header,
                generate_text(n),
                middle,
                generate_text(-n - 1),
                f"{footer} page {n}",
            ),
        )
        for n in range(4)
    ]
    rows += [
        (10, "https://b.example/", make_non_semantic_html(header, generate_text(10)))
    ]
    expected = {
        n: (f"{generate_text(n)} {generate_text(-n - 1)}", 3) for n in range(4)
    } | {10: (f"{header} {generate_text(10)}", 0)}
    assert (
        collect_by_id(
            extract_main_text(pages(spark, rows)), "text", "n_repeated", key="page_id"
        )
        == expected
    )


def test_host_block_counts_are_independent_of_shard_size(spark, monkeypatch, salted):
    rng = random.Random(1)
    pages_by_block = {
        generate_text(size, 15): set(rng.sample(range(120), size))
        for size in (5, 23, 24, 25, 120)
    }
    blocks_by_page = [
        [block for block, page_ids in pages_by_block.items() if n in page_ids]
        for n in range(120)
    ]
    rows = [
        (
            n,
            f"http://big.example/{n}",
            make_non_semantic_html(generate_text(f"own {n}"), *blocks_by_page[n]),
        )
        for n in range(120)
    ]
    rows += [
        (
            200 + n,
            "http://small.example/",
            make_non_semantic_html(generate_text(n), generate_text("footer", 15)),
        )
        for n in range(2)
    ]
    expected = {
        n: " ".join(
            [
                generate_text(f"own {n}"),
                *(b for b in blocks_by_page[n] if len(pages_by_block[b]) < 24),
            ]
        )
        for n in range(120)
    }
    for shard_pages in (512, 40, 3):
        monkeypatch.setattr(html_extraction, "SHARD_PAGES", shard_pages)
        actual_df = extract_main_text(
            pages(spark, rows), TemplateRules(around=RepeatThreshold(0.2, 2))
        )
        assert collect_by_id(actual_df, "text", key="page_id") == expected | {
            200: generate_text(0),
            201: generate_text(1),
        }


def test_handles_sharded_hosts_with_no_repeated_blocks_or_null_html(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHARD_PAGES", 1)
    rows = [(n, "http://a.example/", generate_text(n)) for n in range(6)] + [
        (n, "http://b.example/", None) for n in (6, 7, 8)
    ]
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "text", key="page_id")
    assert actual == {page_id: page or "" for page_id, _, page in rows}


def test_article_nested_in_boilerplate_is_used_only_as_fallback(spark):
    wrapped_article = "<form><div class='content-sidebar-wrap'><article>story<nav>more</nav></article>links</div></form>"
    page_with_comments = "<div>story</div><div id=comments><article>first<article>reply</article></article></div>"
    actual_df = extract_main_text(
        pages(spark, [(1, None, wrapped_article), (2, None, page_with_comments)])
    )
    assert collect_by_id(actual_df, "text", key="page_id") == {1: "story", 2: "story"}


def test_preserves_text_of_duplicate_pages_and_edge_case_rows(spark):
    footer = generate_text("footer", 15)
    long_text = generate_text("long", 200_000)
    rows = [
        (n, "http://a.example/", make_non_semantic_html(generate_text(n // 3), footer))
        for n in (0, 1, 2, 3, 3)
    ]
    rows += [
        (4, None, make_non_semantic_html("alone", footer)),
        (5, None, None),
        (None, "", ""),
        (6, "::", make_non_semantic_html(long_text)),
    ]
    actual = [
        row["text"]
        for row in collect_records(
            extract_main_text(pages(spark, rows)).orderBy("page_id")
        )
    ]
    assert actual == [
        "",
        *[generate_text(0)] * 3,
        *[generate_text(1)] * 2,
        f"alone {footer}",
        "",
        long_text,
    ]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a<b>b</b>c &amp;lt; &#233;\n\t d<br>e", ["abc &lt; é d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style>1 < 2",
            ["1 < 2"],
        ),
        ('<P TITLE="a > b">x</P><img alt=it\'s>y', ["x", "y"]),
        (
            "<header>h</header><article><header>title</header>x<aside>s</aside></article><form>f</form>",
            ["title", "x"],
        ),
        (
            "<div id=comments><article>c</article></div><div class='has-sidebar shadow'>x</div>",
            ["x"],
        ),
        (
            "<p class=ad>buy<p>x<ul><li class=promo>buy<li>y</ul><div hidden>z</div>",
            ["x", "y"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><div>see <a href=/>this</a></div>",
            ["see this"],
        ),
        ("</div></div>x<div class='cut", ["x"]),
        ("x<script>never closed", ["x"]),
    ],
)
def test_read_blocks_extracts_content_text(page, expected):
    parts, zones = read_blocks(page)
    assert [
        text for text, zone in zip(parts[1::2], zones) if zone in (PLAIN, ARTICLE)
    ] == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<", "<a b='", "<!--", "<script", "</p>", "9"]
)
def test_parses_pathological_markup_in_one_pass(unit):
    # Synthetic, deliberately malformed HTML.
    assert read_blocks("start <p>&#" + unit * 100_000)[0][1] == "start"
