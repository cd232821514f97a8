"""Extract shop pages and their navigation links from the proxy response log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    contains,
    count_distinct,
    desc,
    explode,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    replace,
    row_number,
    translate,
    try_validate_utf8,
)

from gondola.functions import markup, urls
from gondola.functions.text import is_non_empty, or_null
from gondola.operators.execution import materialize
from gondola.operators.graph import shortest_hop_counts
from gondola.operators.joins import lookup_join
from gondola.operators.ranking import first_per_key
from gondola.schemas import SNAPSHOT_KEY

PAGE_KEY = (*SNAPSHOT_KEY, "source_file")

MAX_FILE_STEM_LENGTH = 100

# The element containing a landing page's category links, and the regex for category codes.
CATEGORY_NAV_CLASS = "home-food-view__category-SEO-links"
CATEGORY_NAV_SELECTOR = f"nav.{CATEGORY_NAV_CLASS}"
CATEGORY_CODE_PATTERN = r"cat\p{Nd}+"


def decode_body() -> Column:
    """Decode the response ``body`` as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(col("body").cast("string"))


def get_shop_responses(captures: DataFrame) -> DataFrame:
    """Filter to HTML responses from the shop's domain and derive a ``source_file`` name from each URL.

    File stems are truncated to ``MAX_FILE_STEM_LENGTH`` characters, so URLs with a long common prefix collide.
    """
    stem = translate(replace(col("url"), lit("https://")), "/", "_")
    return captures.where(
        contains("url", "shop_domain") & col("content_type").contains("text/html")
    ).withColumn(
        "source_file", concat(left(stem, lit(MAX_FILE_STEM_LENGTH)), lit(".html"))
    )


def get_latest_pages(captures: DataFrame) -> DataFrame:
    """Return the latest response per snapshot and file name, regardless of its status or body."""
    return first_per_key(get_shop_responses(captures), PAGE_KEY, [desc("seq")])


def count_responses(captures: DataFrame) -> DataFrame:
    """Count the distinct ``responses`` per snapshot and file name."""
    return (
        get_shop_responses(captures)
        .groupBy(*PAGE_KEY)
        .agg(count_distinct("seq").alias("responses"))
    )


def find_overwritten_pages(captures: DataFrame) -> DataFrame:
    """Find captured URLs whose products are never loaded because a later URL maps to the same file name."""
    captured_urls = (
        get_shop_responses(captures)
        .groupBy(*PAGE_KEY, "url")
        .agg(F.max("seq").alias("seq"))
    )
    latest_urls = first_per_key(
        captured_urls, PAGE_KEY, [desc("seq")]
    ).withColumnsRenamed({"url": "kept_url", "seq": "kept_seq"})
    return lookup_join(captured_urls, latest_urls, PAGE_KEY).where(
        col("url") != col("kept_url")
    )


def nav_categories(pages: DataFrame) -> DataFrame:
    """Extract the links with non-empty text and href from each page's first category navigation element."""
    links = markup.select(
        decode_body(),
        "a",
        CATEGORY_NAV_SELECTOR,
        name=markup.text(),
        href=markup.attribute("href"),
    )
    valid_links = F.filter(
        links, lambda link: is_non_empty(link["name"]) & is_non_empty(link["href"])
    )
    href = col("link.href")
    return (
        pages.where(decode_body().contains(CATEGORY_NAV_CLASS))
        .select(*PAGE_KEY, "shop_domain", posexplode(valid_links).alias("pos", "link"))
        .select(
            *PAGE_KEY,
            "pos",
            "link.name",
            coalesce(
                or_null(urls.path_segment(href, 2)), urls.path_segment(href, 1)
            ).alias("slug"),
            regexp_extract(href, CATEGORY_CODE_PATTERN, 0).alias("cat_id"),
            urls.resolve(concat(lit("https://www."), "shop_domain"), href).alias("url"),
        )
    )


def aggregate_nav_slugs(categories: DataFrame) -> DataFrame:
    """Return the distinct lowercase category slugs per snapshot, with the number of pages linking to each."""
    return (
        categories.where(is_non_empty("slug"))
        .groupBy(*SNAPSHOT_KEY, lower("slug").alias("slug"))
        .agg(count_distinct("source_file").alias("page_count"))
        .withColumn(
            "slug_order",
            row_number().over(Window.partitionBy(*SNAPSHOT_KEY).orderBy("slug")),
        )
    )


def compute_link_depths(captures: DataFrame) -> DataFrame:
    """Compute each captured URL's minimum link depth from a landing page in its snapshot, or null if unreachable."""
    latest_responses = first_per_key(
        get_shop_responses(captures), [*SNAPSHOT_KEY, "url"], [desc("seq")]
    )
    elements = markup.select(
        decode_body(),
        f"a[href], {CATEGORY_NAV_SELECTOR}",
        tag=markup.tag(),
        href=markup.attribute("href"),
    )
    hrefs = array_distinct(
        F.filter("elements", lambda element: element["tag"] == "a")["href"]
    )
    parsed_pages = materialize(
        latest_responses.withColumn("elements", elements).select(
            *SNAPSHOT_KEY,
            "url",
            array_contains("elements.tag", "nav").alias("is_landing"),
            hrefs.alias("hrefs"),
        )
    )
    # Sort so that pages of the same listing get adjacent node IDs. Materialize immediately to keep the IDs stable.
    nodes = materialize(
        parsed_pages.orderBy(*SNAPSHOT_KEY, "url").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    target_url = urls.strip_fragment(urls.resolve(col("url"), col("href")))
    edges = (
        nodes.withColumn("href", explode("hrefs"))
        .select(col("node").alias("source"), *SNAPSHOT_KEY, target_url.alias("url"))
        .join(
            nodes.select(*SNAPSHOT_KEY, "url", col("node").alias("target")),
            [*SNAPSHOT_KEY, "url"],
        )
    )
    hop_counts = shortest_hop_counts(
        nodes.where("is_landing").select("node"), edges.select("source", "target")
    )
    return nodes.join(hop_counts, "node", "left").select(
        *SNAPSHOT_KEY, "url", col("hops").alias("depth")
    )
