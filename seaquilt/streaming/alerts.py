"""Streaming jobs that monitor fishing in protected areas and vessel visits to the closed site."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from seaquilt.functions.totals import sum_or_zero
from seaquilt.jobs import job
from seaquilt.operators.cell_cover import CellCover
from seaquilt.operators.ordering import sessionize_spans
from seaquilt.plans.cohort import build_geofence_runs
from seaquilt.plans.geofence import protected_since
from seaquilt.plans.study import CLOSURE, Closure
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import read_table
from seaquilt.streaming.feed import FeedConfig, cached
from seaquilt.streaming.table import BatchTable


def merge_alerts(hits: DataFrame) -> DataFrame:
    """Aggregate new geofence hits and stored alerts into one alert per site, vessel and day."""
    return hits.groupBy("wdpaid", "mmsi", "date").agg(
        F.sum("hours").alias("hours"),
        F.sum("n_points").alias("n_points"),
        F.min("first_file").alias("first_file"),
    )


def merge_visits(spans: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each vessel's date spans into visits if they overlap or are within ``max_gap_days``."""
    sums = F.sum("n_points").alias("n_points"), sum_or_zero("hours").alias("hours")
    distinct_spans_df = spans.groupBy("mmsi", "start_date", "end_date").agg(*sums)
    return (
        sessionize_spans(distinct_spans_df, "mmsi", max_gap_days, "visit")
        .groupBy("mmsi", "visit")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *sums,
        )
        .drop("visit")
    )


@job
def stream_mpa_incursions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Maintain one alert per site, vessel and day for fishing inside an active protected area.

    A parcel is active from its ``status_yr`` onward, and never if that year is unknown.
    Late-arriving rows update the alert for their event date.
    """
    schema = "wdpaid long, mmsi long, date date, hours double, n_points long, first_file string"
    store = ProductStore(spark, out_dir)
    vessel_day_key = ["mmsi", "date"]
    alerts_table = BatchTable(
        store, "incursions", schema, merge_alerts, ["date"], vessel_day_key
    )
    cover = protected_since(read_table(spark, data_dir, "mpa_polygons"), ["wdpaid"])
    fishing_df = feed.effort(spark, data_dir).filter(
        "mmsi IS NOT NULL AND fishing_hours > 0"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            hits_df = cover.tag_totals(
                batch_df,
                vessel_day_key,
                keep_together=True,
                hours=F.sum("fishing_hours"),
                n_points=count("*"),
                first_file=F.min("source_file"),
            )
            alerts_table.upsert(batch_id, hits_df.filter("status_yr <= year(date)"))

    return feed.follow(fishing_df.drop("year", "month"), alerts_table, process_batch)


@job
def stream_vessel_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
    closure: Closure = CLOSURE,
    max_gap_days: int = 3,
) -> DataFrame:
    """Track vessel visits to the closed site. Late-arriving rows can extend or merge visits."""
    schema = "mmsi long, start_date date, end_date date, n_points long, hours double"
    combiner = partial(merge_visits, max_gap_days=max_gap_days)
    visits_table = BatchTable(
        ProductStore(spark, out_dir), "vessel_visits", schema, combiner
    )
    geofence = CellCover.of_runs(
        build_geofence_runs(read_table(spark, data_dir, "mpa_polygons"), closure), []
    )
    nearby_df = feed.effort(spark, data_dir).filter(
        closure.box.contains() & col("mmsi").isNotNull()
    )
    spans_df = geofence.tag(nearby_df).selectExpr(
        "mmsi", "date start_date", "date end_date", "1 n_points", "fishing_hours hours"
    )
    return feed.follow(
        spans_df, visits_table, lambda df, batch_id: visits_table.upsert(batch_id, df)
    )
