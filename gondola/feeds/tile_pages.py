"""Parse tile feed shop pages: the category menu, per-category result counts, and paginated product grids."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    from_json,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    startswith,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from gondola.feeds.page_cache import is_successful_fetch
from gondola.functions import markup, urls
from gondola.functions.binding import let
from gondola.functions.text import is_non_empty, null_to_empty

GRID_PAGE_SIZE = 100

# Link label and CSS selectors for category links, result counts and product tiles.
MENU_LINK_LABEL = "Ver todo"
RESULT_COUNT_SELECTOR = ".product-results-count"
TILE_SELECTOR = "div.product"
TILE_IMAGE_SELECTOR = ".image-container img.tile-image"
TILE_TEXT_FIELDS = {
    "discount_value": markup.text(".tile-body", ".discount-value .marker"),
    "price": markup.text(".tile-body", ".price .sales .value"),
    "price_per_unit": markup.text(".tile-body", ".unit-price-row .unit-price-per-unit"),
    "name": markup.text(".pdp-link h2.link.product-name-gtm"),
}
TILE_LINK_FIELDS = {
    "title_link": markup.attribute("href", ".pdp-link a[href]"),
    "image_link": markup.attribute("href", ".image-container a[href]"),
    "any_link": markup.attribute("href", "a[href]"),
}

_PAGES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class GridConfig:
    """The product grid path, relative to a shop's base URL, and the minimum price filter.

    ``by_shop`` holds per-shop overrides, keyed by base URL.
    """

    path: str = "/grid"
    min_price: float = 0.01
    by_shop: Mapping[str, GridConfig] = field(default_factory=dict)

    def _of_shop(self, value: Callable[[GridConfig], str]) -> Column:
        overrides_json = json.dumps(
            {shop: value(grid) for shop, grid in self.by_shop.items()}
        )
        override = try_element_at(
            from_json(lit(overrides_json), "map<string, string>"), col("base_url")
        )
        return coalesce(override, lit(value(self)))

    def endpoint(self) -> Column:
        """Return the grid URL for the shop at ``base_url``, without query parameters."""
        return concat("base_url", self._of_shop(lambda grid: grid.path))

    def category_address(self) -> Column:
        """Return the URL prefix shared by all grid pages of the category ``cgid``."""
        min_price = self._of_shop(lambda grid: f"{grid.min_price:.2f}")
        return format_string(
            "%s?cgid=%s&pmin=%s",
            self.endpoint(),
            urls.form_encode(col("cgid")),
            min_price,
        )


def _filter_fetches_without_params(fetch_log: DataFrame) -> DataFrame:
    return fetch_log.where(
        is_successful_fetch() & (col("params").isNull() | (size("params") == 0))
    )


def filter_home_pages(fetch_log: DataFrame) -> DataFrame:
    """Return successful fetches of shop home pages."""
    return _filter_fetches_without_params(fetch_log).where(
        col("url") == concat("base_url", lit("/"))
    )


def filter_category_pages(fetch_log: DataFrame) -> DataFrame:
    """Return successful fetches of ``base_url/cgid/``, adding a ``cgid`` column."""
    path = substr("url", length("base_url") + 1)
    return (
        _filter_fetches_without_params(fetch_log)
        .withColumn("cgid", regexp_extract(path, r"^/([^/]+)/\z", 1))
        .where(startswith("url", "base_url") & is_non_empty("cgid"))
    )


def filter_grid_pages(
    fetch_log: DataFrame, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Return successful fetches of product grid pages."""
    return fetch_log.where(is_successful_fetch() & (col("url") == grid.endpoint()))


def extract_menu_hrefs(body: Column | str) -> Column:
    """Extract the unresolved hrefs of a home page's category links, in document order."""
    links = markup.select(
        body, "a", label=markup.sole_text(), href=markup.attribute("href")
    )
    return F.filter(links, lambda link: link["label"].contains(MENU_LINK_LABEL))["href"]


def extract_menu_slugs(body: Column | str) -> Column:
    """Extract the distinct top-level category slugs from a home page's menu."""
    slugs = transform(
        extract_menu_hrefs(body), lambda href: lower(urls.path_segment(href, 1))
    )
    return array_distinct(F.filter(slugs, lambda slug: is_non_empty(slug)))


def extract_result_total(body: Column | str) -> Column:
    """Extract the product count reported by a category page, or 0 if it cannot be parsed.

    Only the first word is parsed: '2.311 Resultados' gives 2311, but '2 311 Resultados' gives 2.
    """

    def parse_count(counter: Column) -> Column:
        first_word = substring_index(
            coalesce(counter["inner"], counter["whole"]), " ", 1
        )
        return coalesce(
            regexp_replace(first_word, "[^0-9]", "").try_cast("long"), lit(0)
        )

    texts = markup.read(
        body,
        inner=markup.text(f"{RESULT_COUNT_SELECTOR} span"),
        whole=markup.text(RESULT_COUNT_SELECTOR),
    )
    return let(texts, parse_count)


def page_size(total: Column, page_start: Column) -> Column:
    """Return the number of products to request for the grid page at offset ``page_start``."""
    return least(total - page_start, lit(GRID_PAGE_SIZE))


def build_grid_requests(
    totals: DataFrame, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Expand each category's ``total`` into requests: ``page_start``, ``sz``, ``full_url`` and ``cache_key``.

    Totals are scraped and can be arbitrarily large, so each is split into blocks and repartitioned to avoid skew.
    """
    total = col("total")
    block = col("block")
    page_start = col("page_start")
    block_size = GRID_PAGE_SIZE * _PAGES_PER_BLOCK
    last_in_block = block + least(total - block, lit(block_size)) - 1
    return (
        totals.where(total > 0)
        .withColumn("block", explode(sequence(lit(0), total - 1, lit(block_size))))
        .repartition(totals.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "page_start", explode(sequence(block, last_in_block, lit(GRID_PAGE_SIZE)))
        )
        .withColumn("sz", page_size(total, page_start).cast("int"))
        .withColumn(
            "full_url",
            format_string(
                "%s&start=%d&sz=%d", grid.category_address(), page_start, "sz"
            ),
        )
        .withColumn("cache_key", urls.cache_key("full_url"))
        .drop("total", "block")
    )


def count_tiles(body: Column | str) -> Column:
    """Count the product tiles on a grid page."""
    return size(markup.select(body, TILE_SELECTOR, tag=markup.tag()))


def page_tiles(body: Column | str) -> Column:
    """Extract the fields of each tile on a grid page, as an array of structs for :func:`explode_tiles`."""
    image_fields = {
        "image_tag": markup.tag(TILE_IMAGE_SELECTOR),
        "image": markup.attribute("src", TILE_IMAGE_SELECTOR),
    }
    return markup.select(
        body, TILE_SELECTOR, **TILE_TEXT_FIELDS, **image_fields, **TILE_LINK_FIELDS
    )


def explode_tiles(pages: DataFrame, tiles: Column, *keep_cols: str) -> DataFrame:
    """Explode ``tiles`` into one raw product row each, with the page's ``keep_cols`` and the tile's ``pos`` first."""
    tile = col("tile")
    href = coalesce(*(tile[link] for link in TILE_LINK_FIELDS))
    return pages.select("*", posexplode(tiles).alias("pos", "tile")).select(
        *keep_cols,
        "pos",
        *(null_to_empty(tile[name]).alias(name) for name in TILE_TEXT_FIELDS),
        when(tile["image_tag"].isNull(), "").otherwise(tile["image"]).alias("image"),
        when(is_non_empty(href), urls.resolve(col("base_url"), href))
        .otherwise("")
        .alias("url"),
    )
