"""Incrementally aggregate daily effort files by cell, zone and day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, substring_index

from seaquilt.jobs import job
from seaquilt.plans.effort import REPORT_COLUMNS, yearly_means
from seaquilt.plans.zones import ZONE_KEY, read_zones, build_zone_cover
from seaquilt.sources.effort import (
    DAILY_COLUMNS,
    daily_folder,
    parse_effort_rows,
    file_day,
    get_quarantined_lines,
    read_daily_files,
    usable,
)
from seaquilt.sources.files import Files
from seaquilt.sources.store import ProductStore
from seaquilt.streaming.feed import FeedConfig, cached
from seaquilt.streaming.table import BatchTable

_CELL_SCHEMA = "lat double, lon double, total_fishing_hours double"
_ZONE_MONTH_SCHEMA = "iso3 string, ecoregion string, year int, month int"
_REPORT_SCHEMA = "date date, lat double, lon double, mmsi long, fishing_hours double"
_MONTH_KEY = ("year", "month")


def make_sum_combiner(
    keys: Sequence[str], *measures: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a :class:`BatchTable` ``combine`` function that sums ``measures`` by ``keys``."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def quarantine_table(store: ProductStore) -> BatchTable:
    """Return the table of invalid lines quarantined by :func:`stream_monthly_grid`."""
    columns = (*DAILY_COLUMNS, "source_file", "reason")
    return BatchTable(
        store, "monthly_grid_quarantine", ", ".join(f"{c} string" for c in columns)
    )


def late_reports_table(store: ProductStore) -> BatchTable:
    """Return the table of rows that exceeded the allowed lateness in :func:`stream_daily_totals`."""
    return BatchTable(store, "late_reports", f"{_REPORT_SCHEMA}, source_file string")


def apply_new_files(spark: SparkSession, folder: str, out_dir: str | None) -> DataFrame:
    """Add a folder's unprocessed files to the stored cell-year totals and return the yearly means.

    Files are deduplicated by name, regardless of folder. Each load is logged before it is applied
    to the totals under the same batch ID, so the next run completes an interrupted load first.
    """
    store = ProductStore(spark, out_dir)
    combiner = make_sum_combiner(["year", "lat", "lon"], "total_fishing_hours")
    totals_table = BatchTable(
        store, "cell_year_totals", f"year int, {_CELL_SCHEMA}", combiner, ["year"]
    )
    applied_files_table = BatchTable(store, "applied_files", "name string")

    def apply_pending_load() -> int:
        last_load = applied_files_table.notes()
        if last_load["batch"] > totals_table.notes()["batch"]:
            effort_df = parse_effort_rows(read_daily_files(spark, last_load["paths"]))
            changes_df = effort_df.withColumnRenamed(
                "fishing_hours", "total_fishing_hours"
            )
            totals_table.upsert(last_load["batch"], changes_df)
        return last_load["batch"]

    last_batch_id = apply_pending_load()
    if Files(spark).exists(folder):
        file_name = substring_index("path", "/", -1).alias("name")
        new_files_df = applied_files_table.unseen(
            spark.read.load(folder, "binaryFile").select(file_name)
        )
        if paths := sorted(f"{folder}/{row.name}" for row in new_files_df.collect()):
            applied_files_table.upsert(last_batch_id + 1, new_files_df, paths=paths)
            apply_pending_load()
    return yearly_means(totals_table.read())


@job
def incremental_mean_yearly_effort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update mean yearly effort incrementally, reading only unprocessed daily files."""
    return apply_new_files(spark, daily_folder(data_dir), out_dir)


@job
def stream_monthly_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Maintain the global monthly effort grid. Late rows update the month of their event date."""
    store = ProductStore(spark, out_dir)
    schema = f"year int, month int, {_CELL_SCHEMA}, n_points long"
    combiner = make_sum_combiner(
        [*_MONTH_KEY, "lat", "lon"], "total_fishing_hours", "n_points"
    )
    grid_table = BatchTable(store, "monthly_grid", schema, combiner, _MONTH_KEY)
    quarantine = quarantine_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = usable(batch_df).selectExpr(
            "*", "fishing_hours total_fishing_hours", "1 n_points"
        )
        with cached(batch_df):
            quarantine.upsert(batch_id, get_quarantined_lines(batch_df))
            grid_table.upsert(batch_id, changes_df)

    return feed.follow(feed.parsed_lines(spark, data_dir), grid_table, process_batch)


@job
def stream_zone_effort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Maintain monthly fishing pressure per zone.

    A state table tracks the vessels seen per zone and month, so each batch counts only new ones.
    It is written after the totals, so a replayed batch identifies the same new vessels.
    """
    store = ProductStore(spark, out_dir)
    keys = [*ZONE_KEY, *_MONTH_KEY]
    schema = f"{_ZONE_MONTH_SCHEMA}, hours double, n_points long, n_vessels long"
    combiner = make_sum_combiner(keys, "hours", "n_points", "n_vessels")
    totals_table = BatchTable(store, "zone_months", schema, combiner, _MONTH_KEY)
    vessels_table = BatchTable(
        store,
        "zone_vessel_months",
        f"{_ZONE_MONTH_SCHEMA}, mmsi long",
        periods=_MONTH_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_vessels_df = vessels_table.unseen(batch_df.filter("mmsi IS NOT NULL"))
            totals_table.upsert(
                batch_id, _compute_increments(batch_df, new_vessels_df, keys)
            )
        vessels_table.upsert(batch_id, new_vessels_df)

    zone_effort_df = build_zone_cover(read_zones(spark, data_dir), ZONE_KEY).tag(
        feed.effort(spark, data_dir)
    )
    return feed.follow(
        zone_effort_df.select(*keys, "mmsi", "fishing_hours"),
        totals_table,
        process_batch,
    )


@job
def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
    allowance_days: int = 30,
) -> DataFrame:
    """Publish daily fleet totals from deduplicated rows that are at most ``allowance_days`` late.

    Lateness is based on the date in the file name, independent of batch boundaries. Incoming rows
    are compared only with stored rows for the same dates, and only the increments are written.
    """
    store = ProductStore(spark, out_dir)
    day_key = ["date"]
    schema = "date date, n_points long, n_vessels long, hours double"
    combiner = make_sum_combiner(day_key, "n_points", "n_vessels", "hours")
    totals_table = BatchTable(store, "daily_totals", schema, combiner, day_key)
    late_table = late_reports_table(store)
    reports_table = BatchTable(
        store, "distinct_reports", _REPORT_SCHEMA, periods=day_key
    )
    vessels_table = BatchTable(
        store, "vessel_days", "date date, mmsi long", periods=day_key
    )
    is_too_late = coalesce(datediff(file_day(), "date") > allowance_days, lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = batch_df.filter("NOT too_late").select(*REPORT_COLUMNS)
        with cached(batch_df):
            late_table.upsert(batch_id, batch_df.filter("too_late"))
            new_reports_df = reports_table.insert_unseen(batch_id, accepted_df)
        new_vessels_df = vessels_table.insert_unseen(
            batch_id, new_reports_df.filter("mmsi IS NOT NULL")
        )
        totals_table.upsert(
            batch_id, _compute_increments(new_reports_df, new_vessels_df, day_key)
        )

    stream_df = (
        feed.effort(spark, data_dir)
        .withColumn("too_late", is_too_late)
        .drop("year", "month")
    )
    return feed.follow(stream_df, totals_table, process_batch)


def _compute_increments(
    effort_df: DataFrame, new_vessels_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the increments to the totals from effort rows and their newly seen vessels."""
    increments_df = effort_df.selectExpr(
        *keys, "zeroifnull(fishing_hours) hours", "1 n_points", "0 n_vessels"
    )
    return increments_df.unionByName(
        new_vessels_df.selectExpr(*keys, "0D hours", "0 n_points", "1 n_vessels")
    )
