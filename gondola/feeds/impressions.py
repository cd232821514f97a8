"""Products out of saved shop pages: the list a page embeds for analytics, named after its visible cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    forall,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    struct,
    transform,
    translate,
    when,
)

from gondola.feeds.captures import PAGE_KEY, decode_body
from gondola.functions import markup, urls
from gondola.functions.binding import evaluate_once
from gondola.functions.json_values import (
    variant_to_text,
    parse_objects,
    parse_json_strict,
)
from gondola.functions.numbers import parse_finite_number
from gondola.functions.text import is_non_empty, null_to_empty, sentence_case, strip
from gondola.operators.ranking import first_per_key
from gondola.schemas import LISTING_KEY, SNAPSHOT_KEY

# Where a page keeps its product list and its product titles.
IMPRESSIONS_PATTERN = r'(?sU)window\["impressions"\]\s*=\s*(\[.*?\]);'
CARD_TITLE_SELECTOR = "h2.product-card__title"

# The page categories in order of precedence: keyword, code and label.
CATEGORY_RULES = (
    ("productos-frescos", "cat20002", "Productos Frescos"),
    ("la-despensa", "cat20001", "La Despensa"),
    ("parafarmacia", "cat20008", "Parafarmacia"),
    ("mascotas", "cat20007", "Mascotas"),
    ("bebe", "cat20006", "Bebé"),
)
UNKNOWN_CATEGORY = "Unknown"

_ITEM_FIELDS = ("item_name", "price", "coupon", "item_variant")


def page_category(source_file: Column) -> Column:
    """The label of the first keyword in the file name, in any case, else of the first code."""
    by_keyword = [
        when(lower(source_file).contains(keyword), label)
        for keyword, _, label in CATEGORY_RULES
    ]
    by_code = [
        when(source_file.contains(code), label) for _, code, label in CATEGORY_RULES
    ]
    return coalesce(*by_keyword, *by_code, lit(UNKNOWN_CATEGORY))


def _text(member: Column) -> Column:
    """An absent member is '', while a JSON null is 'None', as it is throughout the published history."""
    return when(member.isNull(), "").otherwise(
        coalesce(variant_to_text(member), lit("None"))
    )


def _parse_impression(item: Column) -> Column:
    """A list element's fields. The price is null if it is bad, or if the element is no object."""
    price = when(item["price"].isNull(), 0.0).otherwise(
        parse_finite_number(strip(item["price"].cast("string")))
    )
    return struct(
        strip(_text(item["item_name"])).alias("slug"),
        when(item.isNotNull(), price).alias("price"),
        _text(item["coupon"]).alias("coupon"),
        _text(item["item_variant"]).alias("item_variant"),
    )


def with_cards(pages: DataFrame) -> DataFrame:
    """Add each page's ``cards`` that have a name and a slug, in document order."""
    cards = transform(
        markup.select(
            decode_body(),
            CARD_TITLE_SELECTOR,
            name=markup.text("a"),
            href=markup.attribute("href", "a"),
        ),
        lambda title, pos: struct(
            urls.path_segment(strip(title["href"]), 2).alias("slug"),
            pos.alias("pos"),
            title["name"].alias("name"),
            strip(title["href"]).alias("url"),
        ),
    )
    complete = F.filter(
        cards, lambda card: is_non_empty(card["name"]) & is_non_empty(card["slug"])
    )
    return pages.withColumn("cards", complete)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``body`` by its ``impressions``, its ``cards`` and, if it is faulty, a ``reason``.

    One bad element spoils the whole list of its page, and no other page. Markup is only parsed if the cards
    are used.
    """
    listed = col("listed")
    impressions = col("impressions")
    is_sound = forall(impressions, lambda impression: impression["price"].isNotNull())
    reason = (
        when(is_sound, None)
        .when(col("body").isNotNull() & decode_body().isNull(), "invalid_utf8")
        .when(~is_non_empty(listed), "no_array")
        .when(parse_json_strict(listed, "array<string>").isNull(), "bad_json")
        .otherwise("bad_element")
    )
    return (
        with_cards(pages)
        .withColumn(
            "listed",
            evaluate_once(regexp_extract(decode_body(), IMPRESSIONS_PATTERN, 1)),
        )
        .withColumn(
            "impressions",
            evaluate_once(
                transform(parse_objects(listed, _ITEM_FIELDS), _parse_impression)
            ),
        )
        .withColumns({"reason": reason, "impressions": when(is_sound, impressions)})
        .drop("body", "listed")
    )


def explode_impressions(read: DataFrame) -> DataFrame:
    """One row per list element of the pages from :func:`read_pages`."""
    exploded = read.select(
        *PAGE_KEY, posexplode("impressions").alias("pos", "impression")
    )
    return exploded.select(*PAGE_KEY, "pos", "impression.*")


def _with_card_slugs(read: DataFrame) -> DataFrame:
    return read.withColumn("cards", evaluate_once(col("cards"))).withColumn(
        "card_slugs", evaluate_once(col("cards.slug"))
    )


def _first_card(slug: Column) -> Column:
    return get("cards", array_position("card_slugs", slug).cast("int") - 1)


def explode_cards(read: DataFrame) -> DataFrame:
    """Each page's first complete card per slug."""
    return _with_card_slugs(read).select(
        *PAGE_KEY, inline(transform(array_distinct("card_slugs"), _first_card))
    )


def extract_page_products(read: DataFrame) -> DataFrame:
    """One raw product per impression. It takes name and link from its own page's card, else from its slug.

    Impressions and cards of a page are in the same row, so matching them needs no shuffle.
    """
    matched = transform(
        "impressions", lambda item: item.withField("card", _first_card(item["slug"]))
    )
    return explode_impressions(
        _with_card_slugs(read).withColumn("impressions", evaluate_once(matched))
    ).select(
        *SNAPSHOT_KEY,
        coalesce("card.name", sentence_case(strip(translate("slug", "-", " ")))).alias(
            "name"
        ),
        col("coupon").alias("discount_value"),
        "price",
        col("item_variant").alias("price_per_unit"),
        lit("").alias("image"),
        null_to_empty("card.url").alias("url"),
        "source_file",
        "pos",
    )


def extract_unique_products(read: DataFrame) -> DataFrame:
    """Each snapshot's first product of each name, by file name and place in the list, with its category."""
    first = first_per_key(
        extract_page_products(read), LISTING_KEY, ["source_file", "pos"]
    ).drop("pos")
    return first.withColumn("extracted_category", page_category(col("source_file")))
