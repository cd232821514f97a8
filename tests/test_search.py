"""Test search on known examples and check that direct matching, the stored index and salted joins agree."""

import random

import pytest

from gondola.analytics.shopping import find_cheapest_nearby_offers
from gondola.operators import joins
from gondola.plans import products as plans
from gondola.search import delivery, index, matching, pages
from gondola.search.analysis import compound_tokens
from gondola.sources.datasets import read_table
from tests import plain
from tests.building import (
    make_arrow_table,
    day,
    make_dataframe,
    make_product,
    search,
    store,
)
from tests.comparing import (
    Stopped,
    assert_same_rows,
    get_parquet_mtimes,
    collect_rows,
    tables_in,
)


def get_search_ranks(spark, terms, products, **options):
    searches_df = make_dataframe(spark, "search_log", map(search, terms))
    hits_df = matching.search(
        searches_df, make_dataframe(spark, "prod_products", products), **options
    )
    ranks_by_term = {term: {} for term in terms}
    for hit in hits_df.collect():
        ranks_by_term[hit.term][hit.id] = hit.rank
    return ranks_by_term


def test_search_ranks_match_known_examples(spark):
    catalog = [
        make_product("Leche entera"),
        make_product("Leche de cabra", supermarket="mercados"),
        make_product("Pan tostado"),
        make_product("Piña"),
        make_product("Pan", is_active=False),
    ]
    expected = {
        "leche": {1: 0.243171, 2: 0.243171},
        "pan": {3: 0.486342},
        "PINA": {4: 0.243171},
        "leche entera": {1: 0.396413},
        '"leche de cabra"': {2: 0.394003},
        "leche or piña": {1: 0.121585, 2: 0.121585, 4: 0.121585},
        "sur pan": {3: 1.253568},
        "mercados": {2: 0.607927},
        "pan -tostado": {3: 0.396413},
        "mercados leche": {},
        '"leche cabra"': {},
        "de": {},
    }
    assert get_search_ranks(spark, expected, catalog) == expected


def test_compound_tokens_distinguish_hyphenated_words_and_decimals(spark):
    catalog = [
        make_product(name)
        for name in (
            "Yogur bio-natural 1.5 l",
            "Yogur bio natural 1,5 l",
            "Omega-3",
            "Omega 3",
        )
    ]
    expected = {
        "bio-natural": {1},
        "natural": {1, 2},
        "1.5": {1},
        "5": {2},
        "omega-3": {3},
        "yogur -bio-natural": {2},
    }
    ranks_by_term = get_search_ranks(spark, expected, catalog, tokenize=compound_tokens)
    assert {term: set(hits) for term, hits in ranks_by_term.items()} == expected


def test_compound_tokens_do_not_affect_plain_words(spark, sample_dir):
    searches_df = read_table(spark, sample_dir, "search_log").where(
        "term NOT RLIKE '[-+./]'"
    )
    products_df = read_table(spark, sample_dir, "prod_products").where(
        "name NOT RLIKE '[-+./]'"
    )
    expected = plain.search.search_products(
        {
            "search_log": collect_rows(searches_df),
            "prod_products": collect_rows(products_df),
        }
    )
    assert_same_rows(
        collect_rows(matching.search(searches_df, products_df, compound_tokens)),
        expected,
    )


def test_salting_preserves_hits_and_order(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_PART", 4)
    hits_df = matching.search(
        *(
            read_table(spark, awkward_dir, name)
            for name in ("search_log", "prod_products")
        )
    )
    assert collect_rows(hits_df) == sorted(
        plain.search.search_products(tables_in(awkward_dir)),
        key=lambda hit: hit["term"],
    )


def test_search_index_handles_more_lexemes_than_filter_limit(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(index, "MAX_FILTER_LEXEMES", 3)
    products_df = read_table(spark, awkward_dir, "prod_products")
    warehouse.prod_products.overwrite(products_df)
    index.rebuild_index(warehouse, products_df)
    hits_df = index.search_index(
        warehouse, read_table(spark, awkward_dir, "search_log")
    )
    assert_same_rows(
        collect_rows(hits_df), plain.search.search_products(tables_in(awkward_dir))
    )


def test_retrying_interrupted_promotion_refreshes_index(
    spark, run, warehouse, monkeypatch
):
    def fail_refresh(*_):
        raise Stopped

    warehouse.prod_products.overwrite(
        make_dataframe(spark, "prod_products", [make_product("Omega 3", on=1)])
    )
    index.rebuild_index(warehouse, warehouse.prod_products.read(), tokens="compounds")
    first_day_mtimes = get_parquet_mtimes(warehouse.root)
    staged_df = make_dataframe(
        spark, "staging_products", [make_product("Omega-3", on=2)]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(plans, "refresh_index", fail_refresh)
        plans.promote_by_retailer(staged_df, run)
    plans.promote_by_retailer(staged_df, run)

    assert first_day_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()
    expected_df = index.postings(warehouse.prod_products.read(), compound_tokens)
    assert_same_rows(
        collect_rows(warehouse.search_index.read()), collect_rows(expected_df)
    )
    hits_df = index.search_index(
        warehouse, make_dataframe(spark, "search_log", [search("omega-3")])
    )
    assert [hit.name for hit in hits_df.collect()] == ["Omega-3"]


def test_refresh_overwrites_one_partition_and_rebuild_overwrites_all(spark, warehouse):
    def get_indexed_lexemes():
        return sorted(
            row.lexeme
            for row in warehouse.search_index.read().where("weight = 'B'").collect()
        )

    index.rebuild_index(
        warehouse,
        make_dataframe(
            spark,
            "prod_products",
            [make_product("Pan", on=1), make_product("Sal", on=2)],
        ),
    )
    first_day_mtimes = get_parquet_mtimes(
        warehouse.path(f"prod/search_index/extracted_date={day(1)}")
    )
    warehouse.prod_products.overwrite(
        make_dataframe(spark, "prod_products", [make_product("Miel", on=2)])
    )

    index.refresh_index(warehouse, [day(2)])
    assert get_indexed_lexemes() == ["miel", "pan"]
    assert first_day_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()

    index.rebuild_index(warehouse, warehouse.prod_products.read())
    assert get_indexed_lexemes() == ["miel"]


def test_top_hits_expands_candidates_until_results_are_exact(spark, monkeypatch):
    monkeypatch.setattr(pages, "FIRST_TRY_PAGES", 1)
    monkeypatch.setattr(pages, "WIDENING", 4)
    rng = random.Random(3)
    catalog = [make_product(f"Pan pan {i}", on=1) for i in range(30)]
    catalog += [
        make_product(f"Pan {i}", on=day_num, supermarket=f"c{i % 3}")
        for i in range(200)
        for day_num in (1, 3)
        if i % day_num == 0
    ]
    catalog += [make_product("Sal", on=2), make_product("Sal", on=5, supermarket="c0")]
    rows_by_table = {
        "search_log": [
            search(term, on=day_num)
            for term in ("pan", "sal", "-sal")
            for day_num in range(7)
        ],
        "prod_products": rng.sample(catalog, len(catalog)),
    }
    result_df = pages.top_hits_as_of(
        *(make_dataframe(spark, name, rows) for name, rows in rows_by_table.items())
    )
    tables = {
        name: make_arrow_table(name, rows).to_pylist()
        for name, rows in rows_by_table.items()
    }
    assert_same_rows(
        collect_rows(result_df), plain.search.search_top_hits_as_of(tables)
    )


def test_candidate_pruning_keeps_cheapest_offer_at_radius_boundary(spark):
    rows_by_table = {
        "prod_stores": [
            store("1", f"0.0{10 + 3 * i}", f"0.0{17 * i % 50:02}", name=f"c{i}")
            for i in range(20)
        ],
        "prod_products": [
            make_product("Sal", 30 - i, supermarket=f"c{i}") for i in range(20)
        ],
        "search_log": [
            search("sal", latitude=i / 997 - 0.04, longitude=j / 203)
            for i in range(60)
            for j in range(9)
        ],
    }
    dfs = {
        name: make_dataframe(spark, name, rows) for name, rows in rows_by_table.items()
    }
    result_df = find_cheapest_nearby_offers(
        dfs["search_log"], dfs["prod_products"], dfs["prod_stores"]
    )
    tables = {
        name: make_arrow_table(name, rows).to_pylist()
        for name, rows in rows_by_table.items()
    }
    assert_same_rows(
        collect_rows(result_df), plain.search.cheapest_nearby_offer(tables)
    )


def test_tied_hits_are_split_across_partitions_in_order(spark, monkeypatch):
    monkeypatch.setattr(delivery, "HITS_PER_TASK", 50)
    catalog = [
        make_product(
            f"Pan {i}", day_num, on=day_num, url=None if day_num < 3 else f"/{i}"
        )
        for i in range(30)
        for day_num in range(1, 9)
    ]
    rows_by_table = {
        "search_log": [
            search(term) for term in ("pan", "-sal", "pan or 7", "3", "miel")
        ],
        "prod_products": random.Random(4).sample(catalog, len(catalog)),
    }
    hits_df = matching.search(
        *(make_dataframe(spark, name, rows) for name, rows in rows_by_table.items())
    )
    tables = {
        name: make_arrow_table(name, rows).to_pylist()
        for name, rows in rows_by_table.items()
    }
    expected = sorted(
        plain.search.search_products(tables),
        key=lambda hit: (hit["term"], -hit["rank"], hit["id"]),
    )
    assert collect_rows(hits_df) == expected
    assert max(hits_df.rdd.glom().map(len).collect()) <= 100


def test_hits_are_exploded_after_final_shuffle(spark, capsys):
    products_df = make_dataframe(
        spark,
        "prod_products",
        [make_product("Pan", on=day_num) for day_num in (1, 2, 3)],
    )
    hits_df = matching.search(
        make_dataframe(spark, "search_log", [search("pan")]), products_df
    )
    hits_df.explain()
    assert "Generate" in capsys.readouterr().out.partition("Exchange")[0]
    assert [hit.id for hit in hits_df.collect()] == [1, 2, 3]
