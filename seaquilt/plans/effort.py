"""Ingestion, data quality checks, and grid and time series rollups for the daily effort archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log10,
    monthname,
    quarter,
    row_number,
    when,
)

from seaquilt.functions.grid import BoundingBox
from seaquilt.functions.periods import month_start
from seaquilt.jobs import job
from seaquilt.operators.evaluation import spread
from seaquilt.plans import study
from seaquilt.session import materialize
from seaquilt.sources.effort import (
    TYPED_TABLE,
    effort_path,
    file_day,
    parse_lines,
    read_effort,
    read_effort_lines,
    usable,
)
from seaquilt.sources.store import ProductStore
from seaquilt.sources.tables import open_store_for_inputs

# Effort rows that match on these columns are duplicates of the same report.
REPORT_COLUMNS = ("date", "lat", "lon", "mmsi", "fishing_hours")


def aggregate_cell_totals(effort: DataFrame, *period_cols: str) -> DataFrame:
    """Compute ``total_fishing_hours`` per period and cell; null if all hours are null."""
    total_hours = F.sum("fishing_hours").alias("total_fishing_hours")
    return effort.groupBy(*period_cols, "lat", "lon").agg(total_hours)


def cell_months(effort: DataFrame) -> DataFrame:
    """Pre-aggregate effort by month and cell, for use in place of raw rows in coarser rollups."""
    totals = aggregate_cell_totals(effort, "year", "month")
    return totals.withColumnRenamed("total_fishing_hours", "fishing_hours")


def yearly_means(yearly_totals: DataFrame) -> DataFrame:
    """Average each cell's non-null yearly totals and count them as ``n_years``."""
    return yearly_totals.groupBy("lat", "lon").agg(
        count("total_fishing_hours").alias("n_years"),
        avg("total_fishing_hours").alias("mean_fishing_hours"),
    )


def mean_yearly_hours(effort: DataFrame) -> DataFrame:
    """Per cell, ``mean_fishing_hours``. Years without rows stay out of it; years of zeros count."""
    return yearly_means(aggregate_cell_totals(effort, "year")).drop("n_years")


def publish_mean_yearly_hours(effort: DataFrame, store: ProductStore) -> DataFrame:
    """Write the yearly means to one CSV file and read them back. The grid limits the file size."""
    cells = mean_yearly_hours(effort)
    return store.publish_csv("mean_yearly_effort", cells, single_file=True).read()


def publish_monthly_grid(
    effort: DataFrame,
    region: str,
    box: BoundingBox,
    store: ProductStore,
    single_file: bool = True,
) -> DataFrame:
    """Write the monthly cell totals within a region's bounding box to CSV and read them back."""
    cells = aggregate_cell_totals(effort.filter(box.contains()), "year", "month")
    return store.publish_csv(
        f"{region}_monthly_effort", cells, single_file=single_file
    ).read()


def compute_file_quality(parsed: DataFrame) -> DataFrame:
    """Count the invalid, incomplete, late-arriving and duplicate rows in each daily file.

    Nearly all reports are unique, so a hash aggregation would need a table the size of the archive.
    Rows are instead sorted in bounded-size partitions, and every occurrence of a report after the
    first counts as a duplicate.
    """
    is_usable = col("usable")
    conditions = {
        "n_rows": lit(True),
        "n_unusable": ~is_usable,
        "n_no_mmsi": is_usable & col("mmsi").isNull(),
        "n_no_hours": is_usable & col("fishing_hours").isNull(),
        "n_late": is_usable & (col("date") < file_day()),
        "n_repeats": is_usable & (col("copy") > 1),
    }
    # Invalid rows can all share one key, so salt them with the source file to avoid skew.
    partition_key = F.hash(*REPORT_COLUMNS, when(~is_usable, col("source_file")))
    row_num = row_number().over(
        Window.partitionBy("lot", *REPORT_COLUMNS).orderBy("source_file")
    )
    return (
        spread(parsed.withColumn("lot", partition_key), "lot", n_rows=parsed.count())
        .withColumn("copy", row_num)
        .groupBy("source_file")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )


@job
def normalize_effort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the daily files into a typed table and quarantine invalid rows with a reason.

    Valid and invalid rows are written in one pass, with valid rows partitioned by year. If
    ``out_dir`` is the data directory, all other jobs read this table instead of reparsing the text.
    """
    store = open_store_for_inputs(spark, out_dir, [effort_path(spark, data_dir)])
    partition_cols = ["usable", "year"]
    parsed = (
        parse_lines(read_effort_lines(spark, data_dir))
        .withColumn("year", when(col("usable"), col("year")))
        .sortWithinPartitions(*partition_cols, "lon")
    )
    return usable(
        store.publish_table(TYPED_TABLE, parsed, partition_by=partition_cols).read()
    )


@job
def effort_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, incomplete, late-arriving and duplicate rows in each daily file.

    A row is late if its date precedes the date in its file name. Among identical reports, one in
    the earliest file is the original and the rest are duplicates. The counts may overlap.
    """
    return compute_file_quality(parse_lines(read_effort_lines(spark, data_dir)))


@job
def mean_yearly_effort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each cell's mean yearly fishing hours, averaged over years with non-null totals."""
    return publish_mean_yearly_hours(
        read_effort(spark, data_dir), ProductStore(spark, out_dir)
    )


@job
def galapagos_monthly_effort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    box: BoundingBox = study.GALAPAGOS,
    single_file: bool = True,
) -> DataFrame:
    """Publish monthly fishing hours per cell around the Galapagos Islands."""
    effort = read_effort(spark, data_dir)
    store = ProductStore(spark, out_dir)
    return publish_monthly_grid(effort, "galapagos", box, store, single_file)


@job
def central_pacific_monthly_effort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    box: BoundingBox = study.CENTRAL_PACIFIC,
    single_file: bool = True,
) -> DataFrame:
    """Publish monthly fishing hours per cell on both sides of the antimeridian."""
    effort = read_effort(spark, data_dir)
    store = ProductStore(spark, out_dir)
    return publish_monthly_grid(effort, "central_pacific", box, store, single_file)


@job
def mexican_pacific_monthly_effort(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    box: BoundingBox = study.MEXICAN_PACIFIC,
    single_file: bool = True,
) -> DataFrame:
    """Publish monthly fishing hours per cell around Mexico's offshore Pacific reserves."""
    effort = read_effort(spark, data_dir)
    store = ProductStore(spark, out_dir)
    return publish_monthly_grid(effort, "mexican_pacific", box, store, single_file)


@job
def period_grids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate hours per fished cell around the Galapagos overall, by year and by quarter."""
    fished = galapagos_monthly_effort(spark, data_dir, out_dir).filter(
        "total_fishing_hours > 0"
    )
    periods_expr = """stack(3,
        'total', 'all',
        'year', CAST(year AS STRING),
        'quarter', concat(year, '-Q', quarter(date))) AS (grain, period)"""
    return (
        fished.withColumn("date", month_start())
        .selectExpr(periods_expr, "lat", "lon", "total_fishing_hours")
        .groupBy("grain", "period", "lat", "lon")
        .agg(F.sum("total_fishing_hours").alias("hours"))
        .withColumn("log10_hours", F.round(log10("hours"), 6))
    )


@job
def monthly_calendar_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a monthly time series of Galapagos effort, labelled by month name and quarter."""
    fished = galapagos_monthly_effort(spark, data_dir, out_dir).filter(
        "total_fishing_hours > 0"
    )
    return (
        fished.groupBy(month_start().alias("date"))
        .agg(F.sum("total_fishing_hours").alias("hours"), count("*").alias("n_cells"))
        .withColumns({"month_t": monthname("date"), "quarter": quarter("date")})
        .select("date", "month_t", "quarter", "hours", "n_cells")
    )


@job
def yearly_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the yearly grids for the animated maps of the central and Mexican Pacific.

    The central Pacific map shows the western hemisphere only.
    """
    region_filter = study.CENTRAL_PACIFIC.contains() | study.MEXICAN_PACIFIC.contains()
    monthly = materialize(
        cell_months(read_effort(spark, data_dir).filter(region_filter))
    )
    store = ProductStore(spark, out_dir)

    def publish_region(region: str) -> DataFrame:
        grid = publish_monthly_grid(monthly, region, study.REGIONS[region], store)
        return grid.withColumn("region", lit(region))

    return (
        publish_region("central_pacific")
        .filter("lon < 0")
        .unionByName(publish_region("mexican_pacific"))
        .filter("total_fishing_hours > 0")
        .groupBy("region", "year", "lat", "lon")
        .agg(F.sum("total_fishing_hours").alias("total_fishing_hours"))
    )
