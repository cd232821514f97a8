"""Test that streaming jobs match batch results despite out-of-order data, duplicates and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import md5

from gondola.sources.datasets import INPUT_SCHEMAS, read_table
from gondola.streaming.crawling import CapturedProductsJob, FetchHealthJob, PageCacheJob
from gondola.streaming.offers import OfferStagingJob, PriceDropJob
from gondola.streaming.runner import read_parquet_stream
from gondola.streaming.searches import SearchAnswersJob, SearchSessionsJob
from tests.building import (
    at,
    make_capture,
    fetch,
    make_dataframe,
    render_listing_page,
    make_product,
    make_raw_product,
    search,
)
from tests.comparing import (
    Stopped,
    assert_same_rows,
    get_expected_rows,
    get_parquet_mtimes,
    collect_rows,
)

JOBS = {
    "stream_captured_products": (CapturedProductsJob, "proxy_captures"),
    "stream_page_cache": (PageCacheJob, "fetch_log"),
    "stream_fetch_health": (FetchHealthJob, "fetch_log"),
    "stream_offer_upserts": (OfferStagingJob, "raw_products"),
    "stream_price_drop_alerts": (PriceDropJob, "prod_products"),
    "stream_search_results": (SearchAnswersJob, "search_log"),
    "stream_search_sessions": (SearchSessionsJob, "search_log"),
}


@pytest.mark.parametrize("query", JOBS)
def test_job_handles_out_of_order_rows_duplicates_and_failure_before_commit(
    spark, awkward_dir, warehouse, tmp_path, query
):
    job_type, table_name = JOBS[query]
    job_args = (
        [read_table(spark, awkward_dir, "prod_products")]
        if job_type is SearchAnswersJob
        else []
    )

    class FailingJob(job_type):
        def apply(self, batch):
            super().apply(batch)
            raise Stopped

    source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_parquet_stream(spark, str(input_dir), INPUT_SCHEMAS[table_name])
    arrival_order = random.Random(1).sample(range(len(source_table)), len(source_table))

    pq.write_table(source_table.take(arrival_order[::2]), input_dir / "first.parquet")
    job_type(warehouse, *job_args).catch_up(stream_df)
    pq.write_table(
        source_table.take(arrival_order[1::2] + arrival_order[::6]),
        input_dir / "second.parquet",
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        FailingJob(warehouse, *job_args).catch_up(stream_df)
    resumed_job = job_type(warehouse, *job_args)
    resumed_job.catch_up(stream_df)

    rows_before_compaction = collect_rows(resumed_job.result())
    resumed_job.compact()
    result_df = resumed_job.result()
    assert_same_rows(collect_rows(result_df), rows_before_compaction)
    if job_type is PageCacheJob:
        result_df = result_df.withColumn("html_md5", md5("html")).drop(
            "html", "fetched_date"
        )
    assert_same_rows(collect_rows(result_df), get_expected_rows(query, awkward_dir))
    if job_type is OfferStagingJob:
        assert resumed_job.quarantine.read().count() == 7
    if job_type is CapturedProductsJob:
        assert resumed_job.quarantine.read().count() == len(
            get_expected_rows("page_error_report", awkward_dir)
        )


@pytest.mark.parametrize(
    ("job_type", "row"),
    [
        (
            PageCacheJob,
            lambda i, batch_num: fetch(f"/{i}", f"page {batch_num}", minute=batch_num),
        ),
        (FetchHealthJob, lambda i, batch_num: fetch("/", "", minute=10 * i)),
        (
            CapturedProductsJob,
            lambda i, batch_num: make_capture(
                f"/{i}",
                render_listing_page([{"item_name": f"p{i}", "price": batch_num}]),
            ),
        ),
        (
            OfferStagingJob,
            lambda i, batch_num: make_raw_product(f"p{i}", str(batch_num)),
        ),
        (
            PriceDropJob,
            lambda i, batch_num: make_product(
                f"p{i // 2}", 9 - batch_num - 4 * (1 - i % 2), on=30 - i % 2
            ),
        ),
        (
            SearchSessionsJob,
            lambda i, batch_num: search("pan", visitor_id=i, minute=batch_num),
        ),
    ],
)
def test_single_row_batch_appends_incrementally_without_rewriting_files(
    spark, warehouse, job_type, row
):
    job = job_type(warehouse)
    id_column = INPUT_SCHEMAS[job_type.source].names[0]
    job.apply(make_dataframe(spark, job.source, [row(i, 1) for i in range(40)]))
    mtimes_before = get_parquet_mtimes(warehouse.root)
    rows_before = collect_rows(job.result())
    job.apply(make_dataframe(spark, job.source, [row(0, 2) | {id_column: 99}]))

    assert mtimes_before.items() < get_parquet_mtimes(warehouse.root).items()
    new_files = [
        path
        for path in get_parquet_mtimes(warehouse.root).keys() - mtimes_before.keys()
        if "/openings/" not in path
    ]
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 2
    assert (
        sum(result_row not in rows_before for result_row in collect_rows(job.result()))
        == 1
    )


def test_late_snapshots_insert_update_and_retract_alerts(spark, warehouse):
    job = PriceDropJob(warehouse)
    arrivals = [
        (9, "1.00", []),
        (1, "2.00", [(9, "2.00")]),
        (12, "0.50", [(9, "2.00"), (12, "1.00")]),
        (5, "3.00", [(9, "3.00"), (12, "1.00")]),
        (10, "0.52", [(9, "3.00"), (10, "1.00")]),
        (20, "0.45", [(9, "3.00"), (10, "1.00"), (20, "0.50")]),
    ]
    for day_num, price, expected_alerts in arrivals:
        job.apply(
            make_dataframe(
                spark,
                "prod_products",
                [make_product("Sal", price, day_num, id=day_num)],
            )
        )
        assert (
            sorted(
                (alert.id, str(alert.previous_price))
                for alert in job.result().collect()
            )
            == expected_alerts
        )


def test_price_batch_is_read_once_without_leaking_cached_rdds(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    batch_df = make_dataframe(
        spark,
        "prod_products",
        [make_product("Sal", 9 - day_num, day_num) for day_num in (1, 2, 3)],
    )
    job = PriceDropJob(warehouse)
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    job.apply(batch_df.mapInArrow(count_rows, batch_df.schema))
    assert (rows_read.value, job.result().count()) == (3, 2)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before


def test_alerts_handle_duplicate_rows_duplicate_keys_nulls_and_empty_batches(
    spark, warehouse
):
    job = PriceDropJob(warehouse)
    first_day_rows = [
        make_product("Sal", 1, 1, id=1),
        make_product("Sal", 4, 1, id=2),
        make_product(None, 2, 1, id=3),
    ]
    second_day_rows = [
        make_product("Sal", 3, 2, id=4),
        make_product("Sal", 2, 2, id=5),
        make_product(None, 1, 2, id=6),
    ]
    invalid_offers = [
        make_product("Sal", None, 3, id=7),
        make_product("Sal", 0, 3, id=8),
        make_product("Sal", 1, 3, id=9, is_active=None),
    ]
    for rows in (
        first_day_rows * 2,
        [],
        invalid_offers,
        second_day_rows * 2,
        second_day_rows,
    ):
        job.apply(make_dataframe(spark, "prod_products", rows))
    assert sorted(job.result().select("id", "previous_price").collect()) == [
        (4, 4),
        (5, 4),
        (6, 2),
    ]


def test_late_search_merges_multi_day_sessions(spark, warehouse):
    job = SearchSessionsJob(warehouse)
    half_hourly_searches = [
        search("pan", minute=30 * i, on=1, query_id=i) for i in range(48 * 5)
    ]
    late_search = half_hourly_searches.pop(48 * 4)
    job.apply(make_dataframe(spark, "search_log", half_hourly_searches))
    assert job.result().count() == 2
    job.apply(make_dataframe(spark, "search_log", [late_search]))
    (session,) = collect_rows(job.result())
    assert (session["started_at"], session["searches"]) == (at(1), 48 * 5)
