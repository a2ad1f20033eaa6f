"""Tests for extracting the main content from HTML pages."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pulsefold.llm.html_blocks import FEATURES, extract_block_features
from pulsefold.llm.html_extraction import (
    default_block_tree,
    extract_main_text,
    fit_block_tree,
    extract_page_blocks,
)
from pulsefold.llm.html_layouts import generate_labelled_blocks
from tests.llm.corpora import (
    get_physical_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose for three days, and " * 8 + "then it fell."
SECOND_PARAGRAPH = (
    "Nobody in the valley had seen it so high, though " * 6 + "some said so."
)
ARTICLE_TEXT = f"The flood\n{FIRST_PARAGRAPH}\nIt passed.\n{SECOND_PARAGRAPH}"
ARTICLE_HTML = f"<h1>The flood</h1><p>{FIRST_PARAGRAPH}</p><p>It passed.</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
COMMENT_TEXT = (
    "I was there and it really was quite a lot of water for one small village " * 3
)

PAGES = {
    "semantic": f"""<header><h1>Valley Post</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main>
        <article><header><h1>The flood</h1></header><p>{FIRST_PARAGRAPH}</p><aside>{COMMENT_TEXT}</aside>
        <p>It passed.</p><p>{SECOND_PARAGRAPH}</p><footer>Filed under weather</footer></article>
        <section id="comments"><article><p>{COMMENT_TEXT * 9}</p></article></section></main>
        <form><p>Sign up for our letter</p><button>Go</button></form><footer>{COMMENT_TEXT}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieBanner">{COMMENT_TEXT}</div>
        <div class="layout sidebar-left"><div class="entry-content">{ARTICLE_HTML}</div>
        <div id="side-widgets"><p>{COMMENT_TEXT}</p></div></div><div class="ad_slot">{COMMENT_TEXT}</div>""",
    "anonymous": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>We use cookies to count our readers.</div>
        <div>{ARTICLE_HTML}</div><div><div><b>Kim</b><p>{COMMENT_TEXT}</p></div></div><div>All rights</div>""",
    "flat": f"<ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul><div>All rights reserved</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Buy our boats today</table>",
    "misnamed": f'<article class="comments-open">{ARTICLE_HTML}</article><aside>{COMMENT_TEXT * 9}</aside>',
    "in_a_form": f"<form><nav><ul>{NAV_LINKS_HTML}</ul></nav><article>{ARTICLE_HTML}</article></form>",
}


@pytest.fixture(scope="module")
def tree():
    return default_block_tree()


def extract_texts(spark, tree, html_pages):
    pages_df = spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    ).coalesce(1)
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "words"), tree
    ).orderBy("page_id")
    return [row.text for row in result_df.collect()]


def test_extracts_article_from_every_layout(spark, tree):
    assert dict(
        zip(PAGES, extract_texts(spark, tree, PAGES.values()))
    ) == dict.fromkeys(PAGES, ARTICLE_TEXT)


def test_tree_is_accurate_on_held_out_layouts(tree):
    test_set = np.array(generate_labelled_blocks(pages=200, seed=99), float)
    assert ((tree.predict(test_set[:, :-1]) >= 0.5) == test_set[:, -1]).mean() > 0.98


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b &lt;i&gt; &#233;&#x20AC; &amp;amp;</p>", ["a & b <i> é€ &amp;"]),
        ("<p> a\n\t<b>b</b>c<br>d&nbsp;e </p><p>&nbsp;</p>", ["a bc d\xa0e"]),
        (
            "<p><b>one<br><p>two<div>three</div>four</span></b>",
            ["one", "two", "three", "four"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->a',
            ["a"],
        ),
        (
            '<p hidden>a</p><div style="display: none"><p>b</p></div><p>c<svg>d</svg></p>',
            ["c"],
        ),
        ("<![weird[ x ]]><p>a</p><![if x]>", ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["references", "space", "unclosed", "code", "hidden", "sections", "deep"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert extract_block_features(html)[0] == blocks


def test_block_features_include_neighbor_word_counts_and_link_density():
    _, features = extract_block_features(
        '<p>a <a href="/">b</a></p><p>c d e</p><p><a href="/">f</a></p>'
    )
    assert features[1][:6] == (3, 0, 2, 0.5, 1, 1)


def test_handles_edge_case_pages(spark, tree):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 12_000}</article>"
    html_pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        PAGES["flat"],
        PAGES["flat"],
    ]
    expected = [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 12_000),
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert extract_texts(spark, tree, html_pages) == expected


def test_tree_can_be_trained_on_custom_labels(spark):
    pages_df = spark.createDataFrame(
        list(enumerate(PAGES.values())), "page_id long, html string"
    )
    blocks_df = extract_page_blocks(pages_df.coalesce(1))
    assert blocks_df.columns == ["page_id", "position", "text", *FEATURES]
    links_only_tree = fit_block_tree(
        blocks_df.withColumn("is_content", col("link_density") == 1)
    )
    assert extract_texts(spark, links_only_tree, [PAGES["flat"]]) == [
        "Home\nNews\nSport\nHome\nNews\nSport"
    ]
    untrained_tree = fit_block_tree(
        blocks_df.withColumn("is_content", lit(None).cast("boolean"))
    )
    assert set(
        collect_sorted_tuples(extract_main_text(pages_df, untrained_tree), "text")
    ) == {("",)}


def test_extraction_does_not_shuffle(spark, sample_dir, tree):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert "Exchange" not in get_physical_plan(extract_main_text(pages_df, tree))
