"""Streaming jobs that process the visitor search log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, datediff, exists

from gondola.analytics.catalog import get_current_products
from gondola.functions.instants import utc_date
from gondola.operators.execution import materialize
from gondola.operators.joins import broadcast_if_small, lookup_join
from gondola.schemas import BIGINT, DATE, DOUBLE, TEXT, TIMESTAMP, build_schema
from gondola.search.matching import SearchableCatalog
from gondola.search.reports import best_hits
from gondola.search.sessions import sessions
from gondola.session import new_work_folder
from gondola.sources.files import Folder
from gondola.sources.warehouse import Warehouse
from gondola.streaming.runner import StreamingJob

_MATCHED_TERMS_SCHEMA = build_schema(
    term=TEXT, hits=BIGINT, best_id=BIGINT, best_rank=DOUBLE
)
_ANSWERS_SCHEMA = build_schema(
    query_id=BIGINT, hits=BIGINT, best_id=BIGINT, best_rank=DOUBLE, day=DATE
)
_SEARCHES_SCHEMA = build_schema(
    query_id=BIGINT, visitor_id=BIGINT, term=TEXT, searched_at=TIMESTAMP, day=DATE
)
_SESSIONS_SCHEMA = build_schema(
    visitor_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    searches=BIGINT,
    first_term=TEXT,
    last_term=TEXT,
    day=DATE,
)


class SearchAnswersJob(StreamingJob):
    """Records one result per search, matched against the catalog as of job creation.

    The catalog is built from ``products``, which defaults to the warehouse's published products. Search terms
    repeat often, so the job caches the result for each term, including terms with no hits.
    """

    name = "search_answers"
    source = "search_log"

    def __init__(self, warehouse: Warehouse, products: DataFrame | None = None):
        super().__init__(warehouse)
        if products is None:
            products = warehouse.prod_products.read()
        self.catalog = SearchableCatalog.of(
            get_current_products(products).select("id", "supermarket", "name")
        )
        self.answers = self.table("answers", _ANSWERS_SCHEMA, "day")
        self._found_terms = Folder(
            warehouse.spark, new_work_folder(warehouse.spark, "found-terms")
        )
        self._found_terms.create()

    def _found(self) -> DataFrame:
        return self.warehouse.spark.read.schema(_MATCHED_TERMS_SCHEMA).parquet(
            self._found_terms.path
        )

    def apply(self, batch_df: DataFrame) -> None:
        searches = batch_df.select(
            "query_id", "term", utc_date("searched_at").alias("day")
        )
        new_terms = (
            searches.select("term")
            .dropna()
            .distinct()
            .join(self._found(), "term", "left_anti")
        )
        if not new_terms.isEmpty():
            term_results = new_terms.join(
                best_hits(new_terms, self.catalog), "term", "left"
            )
            term_results.write.parquet(self._found_terms.path, mode="append")
        self.answers.add_unseen(
            lookup_join(searches, self._found(), ["term"], "left").fillna(0, ["hits"]),
            "query_id",
        )

    def result(self) -> DataFrame:
        return self.answers.read().drop("day")


class SearchSessionsJob(StreamingJob):
    """Maintains each visitor's sessions, including open ones, partitioned by start date."""

    name = "search_sessions"
    source = "search_log"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.searches = self.table("searches", _SEARCHES_SCHEMA, "day")
        self.sessions = self.revised_table(
            "sessions", _SESSIONS_SCHEMA, ["visitor_id", "started_at"], "day"
        )

    def _sessions_around(
        self, visits: DataFrame, batch_dates: Sequence[date]
    ) -> tuple[DataFrame, list[date]]:
        """Return the complete sessions that overlap their visitor's ``visit_days``, and the partition dates scanned.

        The session inactivity timeout is shorter than a day, so a session is complete if the margin scanned on both
        sides exceeds its duration by at least one day. The margin is doubled until this holds for every session.
        """
        start_date, end_date, margin_days = (
            utc_date("started_at"),
            utc_date("ended_at"),
            2,
        )
        overlaps_visit = exists(
            "visit_days", lambda day: day.between(start_date, end_date)
        )
        while True:
            scan_dates = [
                day
                for day in self.searches.dates()
                if any(
                    abs((day - batch_date).days) <= margin_days
                    for batch_date in batch_dates
                )
            ]
            candidates = sessions(
                lookup_join(
                    self.searches.read(scan_dates), visits, ["visitor_id"], "left_semi"
                )
            )
            affected_sessions = materialize(
                lookup_join(candidates, visits, ["visitor_id"])
                .where(overlaps_visit)
                .withColumn("day", start_date)
            )
            if affected_sessions.where(
                datediff(end_date, start_date) >= margin_days
            ).isEmpty():
                return affected_sessions, scan_dates
            margin_days *= 2

    def apply(self, batch_df: DataFrame) -> None:
        visitor_searches = batch_df.where(col("visitor_id").isNotNull()).withColumn(
            "day", utc_date("searched_at")
        )
        batch_dates = self.searches.add_unseen(visitor_searches, "query_id")
        if not batch_dates:
            return
        visits = broadcast_if_small(
            visitor_searches.groupBy("visitor_id").agg(
                collect_set("day").alias("visit_days")
            )
        )
        new_sessions, scan_dates = self._sessions_around(visits, batch_dates)

        def find_superseded_sessions(existing_sessions: DataFrame) -> DataFrame:
            """Return the existing sessions that a recomputed session replaces.

            Searches are append-only, so an existing session always falls within the time range of its replacement.
            """
            is_within = col("old.started_at").between(
                col("new.started_at"), col("new.ended_at")
            )
            same_visitor = col("old.visitor_id") == col("new.visitor_id")
            return existing_sessions.alias("old").join(
                new_sessions.alias("new"), same_visitor & is_within, "left_semi"
            )

        self.sessions.replace(scan_dates, find_superseded_sessions, new_sessions)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("day")
