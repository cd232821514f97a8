"""Compare the markup helper with a standard library parse tree on generated malformed HTML."""

import time
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gondola import schemas
from gondola.feeds import crawls
from gondola.functions import elements
from gondola.functions.elements import Document, TagCache, compile_selector
from gondola.functions.markup import select, text
from gondola.operators.execution import empty_dataframe
from gondola.session import BATCH_SETTING
from tests.comparing import QUERIES
from tests.plain import tree

PAGE_QUERIES = [
    "extract_product_tiles",
    "land_tile_products",
    "tile_products_daily_load",
]

HTML_FRAGMENTS = [
    *(
        "<div>",
        '<div class="a">',
        "<DIV CLASS='b a'>",
        '<div class="A"/>',
        "</div>",
        "</DIV >",
        "<p class=b>",
        "</p>",
    ),
    *(
        "<a>",
        "<a href>",
        "<a href=/x/>",
        '<a\nhref = "?a=1&amp;b=&#62;>" href2="x">',
        "<a href='1' href='2'>",
        "</a>",
    ),
    *(
        "<img src=x>",
        "<br/>",
        "</br>",
        "</span>",
        "<!-- <div class='a'> -->",
        "<!---->",
    ),
    *("uno", " dos ", "\n", "&nbsp;", "&euro; & &aacute", "1 < 2", ">", '"'),
]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_select_matches_reference_parser(markup):
    document = Document(markup, TagCache())
    root = tree.parse(markup)
    for selector in ("div", ".a", "div.a.b", ".a .b", "div div a[href]", "a", "img"):
        matches = document.select(0, compile_selector(selector))
        actual = [
            (document.read(element, [], "text"), document.read(element, [], "@href"))
            for element in matches
        ]
        assert actual == [
            (node.text(), node.attrs.get("href")) for node in root.all(selector)
        ]


@pytest.mark.parametrize(
    ("markup", "hrefs"),
    [
        (
            '<SCRIPT>"<a href=no></div>"</script ><style><a href=no></style><a href=1>',
            ["1"],
        ),
        ("<a href=1><script><a href=no>", ["1"]),
        ("<a href=1><!-- <a href=no>", ["1"]),
        ('<a href=1><a href="cut off><a href=no>', ["1"]),
        ("<?xml?><![CDATA[ > <a href=no> ]]><scripted><a href=1>", ["1"]),
        ('<a href="?a&copy=1&para;&notes">', ["?a&copy=1¶&notes"]),
    ],
)
def test_select_ignores_tags_in_non_element_content(markup, hrefs):
    document = Document(markup, TagCache())
    assert [
        document.read(link, [], "@href")
        for link in document.select(0, compile_selector("a"))
    ] == hrefs


def test_deep_nesting_does_not_hit_recursion_limit():
    document = Document("<marker id=1>" * 50_000, TagCache())
    assert len(document.select(0, compile_selector("marker"))) == 50_000


def test_unclosed_links_parse_in_linear_time():
    def measure_cpu_seconds(num_links):
        start_time = time.process_time()
        document = Document("<p>" + "<a href=x>y</b>" * num_links, TagCache())
        labels = [
            document.read(link, [], "sole_text")
            for link in document.select(0, compile_selector("p a"))
        ]
        assert labels == [None] * (num_links - 1) + ["y"]
        return time.process_time() - start_time

    assert min(map(measure_cpu_seconds, [8000] * 3)) < 8 * min(
        map(measure_cpu_seconds, [2000] * 3)
    )


def test_tag_cache_stays_bounded_with_unique_tags():
    tag_cache = TagCache()
    for start in range(0, 30_000, 6000):
        hrefs = [f"/{i}" for i in range(start, start + 6000)]
        document = Document(
            "".join(f'<a href="{href}">x</a>' for href in hrefs), tag_cache
        )
        assert [
            document.read(link, [], "@href")
            for link in document.select(0, compile_selector("a"))
        ] == hrefs
        assert len(tag_cache) < 5000


def test_select_sets_batch_size_only_when_unset(spark):
    spark.conf.set(BATCH_SETTING, 1 << 20)
    select("body", "a", label=text())
    assert spark.conf.get(BATCH_SETTING) == str(1 << 20)
    spark.conf.unset(BATCH_SETTING)
    select("body", "a", label=text())
    assert spark.conf.get(BATCH_SETTING) == str(4 << 20)


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_page_queries_set_batch_size_when_unset(spark, empty_dir, name):
    spark.conf.unset(BATCH_SETTING)
    QUERIES[name](spark, empty_dir)
    assert spark.conf.get(BATCH_SETTING) == str(4 << 20)


def test_tile_extraction_sets_batch_size_on_non_active_session(spark, empty_dir):
    other_session = spark.newSession()
    QUERIES["extract_product_tiles"](other_session, empty_dir)
    assert other_session.conf.get(BATCH_SETTING) == str(4 << 20)


def test_select_bounds_python_memory_on_large_batch(spark, monkeypatch):
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda first_arg, *args: first_arg if args else lambda func: func,
    )
    labels = [[f"Pan {page} {link}" for link in range(100)] for page in range(600)]
    pages = pa.array(
        "".join(f"<a>{label}</a>" for label in page_labels) for page_labels in labels
    )
    tracemalloc.start()
    try:
        result = select(pages, "a", label=text())
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result.to_pylist() == [
        [{"label": label} for label in page_labels] for page_labels in labels
    ]
    assert peak_bytes < 2 << 20


def test_replay_crawls_sets_batch_size_on_fetch_log_session(spark):
    other_session = spark.newSession()
    crawls.replay_crawls(
        empty_dataframe(other_session, schemas.FETCH_LOG),
        empty_dataframe(other_session, schemas.PAGE_CACHE),
    )
    assert other_session.conf.get(BATCH_SETTING) == str(4 << 20)


def test_tags_differing_only_in_href_are_parsed_once():
    tag_cache = TagCache()
    first, second = (tag_cache[f'a class="b c" HREF="/{i}"'] for i in (1, 2))
    assert second.marks is first.marks and second.attributes == {
        "class": "b c",
        "href": "/2",
    }


TAG_FRAGMENTS = [
    ' href="1"',
    ' href="2 >"',
    ' CLASS="a"',
    ' class="b"',
    ' class=""',
    ' x="&amp;"',
    " y='\"'",
    *' /"=z',
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_FRAGMENTS), max_size=3).map("".join),
        min_size=20,
        max_size=40,
    )
)
def test_tag_cache_matches_uncached_parsing(suffixes):
    tag_cache = TagCache()
    assert [tag_cache[f"a{suffix}"] for suffix in suffixes] == [
        elements._parse_tag(f"a{suffix}") for suffix in suffixes
    ]


def test_daily_load_sets_batch_size_on_non_active_session(spark, empty_dir):
    other_session = spark.newSession()
    QUERIES["tile_products_daily_load"](other_session, empty_dir)
    assert other_session.conf.get(BATCH_SETTING) == str(4 << 20)
