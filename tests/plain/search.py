"""Brute-force reference implementation of search that evaluates every term against every product."""

import math
import unicodedata
from collections import Counter
from functools import cache
from itertools import combinations

from pyspark.ml.feature import StopWordsRemover

from tests.plain import loads
from tests.plain.common import (
    current_stores,
    distinct,
    group_rows,
    is_located,
    get_row_key,
    filter_latest_snapshot,
    haversine_metres,
    select_fields,
    runs,
    strip_accents,
)
from tests.plain.compounds import compound_runs
from tests.plain.stemmer import stem

CONFIGS = ("simple", "es_unaccent")


@cache
def stop_words():
    return set(StopWordsRemover.loadDefaultStopWords("spanish"))


def lexemes(text, config, split):
    """Return one lexeme per token, with None in place of stop words."""
    tokens = split(unicodedata.normalize("NFC", text).lower())
    return [token if config == "simple" else spanish(token) for token in tokens]


@cache
def spanish(token):
    if not token.replace("-", "").isalpha():
        return token
    return None if strip_accents(token) in stop_words() else stem(strip_accents(token))


@cache
def postings(supermarket, name, split=runs):
    entries = [(x, "A") for x in lexemes(supermarket, "simple", split)]
    entries += [(x, "B") for x in lexemes(name, "es_unaccent", split)]
    return {
        (pos, lexeme): weight
        for pos, (lexeme, weight) in enumerate(entries, 1)
        if lexeme
    }


def split_query_clauses(term):
    """Yield (text, negated) for each clause and None for each OR operator."""
    parts = term.split('"')
    for i, part in enumerate(parts):
        if i % 2:
            yield part, parts[i - 1].endswith("-")
        else:
            yield from (
                None if word.lower() == "or" else (word.lstrip("-"), word[0] == "-")
                for word in part.split()
            )


@cache
def branches(term, config, split=runs):
    or_branches = [[]]
    for clause in split_query_clauses(term):
        if clause is None:
            or_branches.append([])
        elif phrase := [
            (i, lexeme)
            for i, lexeme in enumerate(lexemes(clause[0], config, split))
            if lexeme
        ]:
            or_branches[-1].append(
                (clause[1], [(i - phrase[0][0], lexeme) for i, lexeme in phrase])
            )
    return list(filter(None, or_branches))


def is_match(query, entries):
    def contains_phrase(phrase):
        return any(
            all((pos + offset, lexeme) in entries for offset, lexeme in phrase)
            for pos, _ in entries
        )

    return any(
        all(contains_phrase(phrase) != negated for negated, phrase in branch)
        for branch in query
    )


def score(query, entries):
    query_lexemes = {
        lexeme for branch in query for _, phrase in branch for _, lexeme in phrase
    }
    matches = [
        (pos, x, {"A": 1.0, "B": 0.4}[weight])
        for (pos, x), weight in entries.items()
        if x in query_lexemes
    ]
    if not query_lexemes:
        return 0
    if len(query_lexemes) == 1 or len(query) > 1:
        weights = [
            [weight for _, x, weight in matches if x == lexeme]
            for lexeme in query_lexemes
        ]
        return (
            sum(w / j**2 for group in weights for j, w in enumerate(group, 1))
            / 1.64493406685
            / len(query_lexemes)
        )
    return 1 - math.prod(
        1
        - math.sqrt(
            a[2] * b[2] / (1.005 + 0.05 * math.exp(min(700, (b[0] - a[0]) / 1.5 - 2)))
        )
        for a, b in combinations(matches, 2)
        if a[1] != b[1]
    )


@cache
def rank(term, supermarket, name, split=runs):
    """Return the product's relevance score for the term, or None if it does not match."""
    queries = [branches(term, config, split) for config in CONFIGS]
    entries = postings(supermarket, name, split)
    if any(is_match(query, entries) for query in queries):
        return round(float(sum(score(query, entries) for query in queries)), 6)
    return None


def hits(term, products, split=runs):
    ranked = [
        (row, rank(term or "", row["supermarket"], row["name"], split))
        for row in products
        if row["is_active"]
    ]
    matches = [
        row | {"term": term, "rank": relevance}
        for row, relevance in ranked
        if relevance is not None
    ]
    return sorted(matches, key=lambda row: (-row["rank"], row["id"]))


def searches(tables):
    return distinct(tables["search_log"], "query_id")


def terms(tables):
    return Counter(row["term"] for row in searches(tables) if row["term"] is not None)


def build_search_index(tables):
    for row in tables["prod_products"]:
        for (pos, lexeme), weight in postings(row["supermarket"], row["name"]).items():
            yield select_fields(row, "id extracted_date") | {
                "pos": pos,
                "lexeme": lexeme,
                "weight": weight,
            }


def refresh_search_index(tables):
    promoted = [
        row | {"id": i}
        for i, row in enumerate(loads.promote_products_by_retailer(tables))
    ]
    for rows in group_rows(
        build_search_index({"prod_products": promoted}), "extracted_date lexeme"
    ).values():
        yield select_fields(rows[0], "extracted_date lexeme") | {
            "products": len(group_rows(rows, "id")),
            "occurrences": len(rows),
        }


def parse_search_terms(tables):
    return [
        dict(
            term=term,
            config=config,
            branch=branch_idx,
            clause=clause_idx,
            token_offset=offset,
            negated=negated,
            lexeme=lexeme,
        )
        for term in terms(tables)
        for config in CONFIGS
        for branch_idx, branch in enumerate(branches(term, config))
        for clause_idx, (negated, phrase) in enumerate(branch)
        for offset, lexeme in phrase
    ]


def get_search_results(search_terms, tables, split=runs):
    columns = "term id name supermarket price url image price_per_unit rank"
    return [
        select_fields(hit, columns)
        for term in search_terms
        for hit in hits(term, tables["prod_products"], split)
    ]


def search_products(tables):
    return get_search_results(terms(tables), tables)


def search_compound_tokens(tables):
    return get_search_results(terms(tables), tables, compound_runs)


def frequent_term_results(tables):
    counts = Counter(
        " ".join(term.lower().split())
        for term in terms(tables).elements()
        if term.strip()
    )
    return get_search_results(
        [term for term, count in counts.items() if 200 * count >= counts.total()],
        tables,
    )


def search_after_each_write(tables):
    def drop_delisted(rows):
        chains = group_rows(rows, "supermarket")
        recent_dates = {
            chain: sorted({row["extracted_date"] for row in group})[-3:]
            for (chain,), group in chains.items()
        }
        recent_rows = [
            row
            for row in rows
            if row["extracted_date"] in recent_dates[row["supermarket"]]
        ]
        listed_products = group_rows(recent_rows, "supermarket name")
        return [
            row
            for row in rows
            if get_row_key(row, "supermarket name") in listed_products
        ]

    def sort_key(hit):
        return (
            -hit["rank"],
            -hit["extracted_date"].toordinal(),
            get_row_key(hit, "supermarket name id"),
        )

    promoted = loads.promote_products_by_retailer(tables)
    backfilled = loads.resume_product_backfill(tables | {"prod_products": promoted})
    columns = "name supermarket extracted_date price rank"
    for stage, rows in enumerate(
        [tables["prod_products"], promoted, backfilled, drop_delisted(backfilled)]
    ):
        rows_with_ids = [row | {"id": row["id"] or 0} for row in rows]
        for term in terms(tables):
            matches = hits(term, rows_with_ids, compound_runs)
            top_hit = (
                select_fields(min(matches, key=sort_key), columns)
                if matches
                else dict.fromkeys(columns.split())
            )
            yield {"stage": stage, "term": term, "hits": len(matches)} | top_hit


def search_match_counts(tables):
    for term, count in terms(tables).items():
        matches = hits(term, tables["prod_products"])
        yield {
            "term": term,
            "searches": count,
            "matched_rows": len(matches),
            "products": len(group_rows(matches, "supermarket name")),
            "supermarkets": len(group_rows(matches, "supermarket")),
            "last_match_date": max(
                (row["extracted_date"] for row in matches), default=None
            ),
        }


def search_top_hits_as_of(tables):
    @cache
    def get_catalog_as_of(day):
        return filter_latest_snapshot(
            [row for row in tables["prod_products"] if row["extracted_date"] <= day],
            "supermarket",
        )

    for search in searches(tables):
        for position, hit in enumerate(
            hits(search["term"], get_catalog_as_of(search["searched_at"].date()))[:10],
            1,
        ):
            hit_fields = select_fields(
                hit, "id name supermarket price extracted_date rank"
            )
            yield select_fields(search, "query_id") | {"place": position} | hit_fields


def stream_search_results(tables):
    catalog = filter_latest_snapshot(tables["prod_products"], "supermarket")
    for search in searches(tables):
        matches = hits(search["term"], catalog)
        top_hit = matches[0] if matches else {}
        yield select_fields(search, "query_id") | {
            "hits": len(matches),
            "best_id": top_hit.get("id"),
            "best_rank": top_hit.get("rank"),
        }


def offers(tables):
    return [
        row
        for row in filter_latest_snapshot(tables["prod_products"], "supermarket")
        if (row["price"] or 0) > 0
    ]


def cheapest_basket(tables):
    catalog = offers(tables)
    items = [row | {"list_date": row["searched_at"].date()} for row in searches(tables)]
    items = [row for row in items if None not in get_row_key(row, "visitor_id term")]
    for rows in group_rows(items, "visitor_id list_date").values():
        basket_terms = {row["term"] for row in rows}
        baskets = [(0, None, None)]
        matches = [hit for term in basket_terms for hit in hits(term, catalog)]
        for (supermarket,), supermarket_hits in group_rows(
            matches, "supermarket"
        ).items():
            min_prices = [
                min(hit["price"] for hit in group)
                for group in group_rows(supermarket_hits, "term").values()
            ]
            baskets.append((-len(min_prices), sum(min_prices), supermarket))
        negated_coverage, total, supermarket = min(baskets)
        best_basket = {
            "terms": len(basket_terms),
            "supermarket": supermarket,
            "covered": -negated_coverage,
            "total": total,
        }
        yield select_fields(rows[0], "visitor_id list_date") | best_basket


def cheapest_nearby_offer(tables):
    catalog = offers(tables)
    stores = current_stores(tables)
    for search in filter(is_located, searches(tables)):
        nearby_stores = [
            (distance, store)
            for store in stores
            if (distance := haversine_metres(search, store)) <= 5000
        ]
        candidates = [
            (hit["price"], hit["id"], distance, store["id"], hit, store)
            for hit in hits(search["term"], catalog)
            for distance, store in nearby_stores
            if store["name"] == hit["supermarket"]
        ]
        if candidates:
            _, _, distance, _, hit, store = min(candidates)
            store_fields = select_fields(store, "store_id") | {"distance_m": distance}
            yield select_fields(search, "query_id") | select_fields(
                hit, "id name supermarket price"
            ) | store_fields


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def search_spelling_suggestions(tables):
    def count_document_frequencies(texts):
        return Counter(
            word for text in texts for word in set(runs(strip_accents(text.lower())))
        )

    vocabulary = count_document_frequencies(
        {row["name"] for row in tables["prod_products"] if row["is_active"]}
    )
    for word, count in count_document_frequencies(terms(tables).elements()).items():
        if len(word) >= 4 and word.isalpha() and word not in vocabulary:
            suggestion = min(
                (w for w in vocabulary if is_one_edit_apart(word, w)),
                key=lambda w: (-vocabulary[w], w),
                default=None,
            )
            yield {
                "word": word,
                "searches": count,
                "suggestion": suggestion,
                "support": vocabulary.get(suggestion),
            }


QUERIES = [
    build_search_index,
    refresh_search_index,
    parse_search_terms,
    search_products,
    search_compound_tokens,
    frequent_term_results,
    search_after_each_write,
    search_match_counts,
    search_top_hits_as_of,
    stream_search_results,
    cheapest_basket,
    cheapest_nearby_offer,
    search_spelling_suggestions,
]
