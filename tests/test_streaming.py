"""Tests for streaming and incremental loads: late data, duplicates, failures and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from seaquilt.plans.study import CLOSURE
from seaquilt.sources.files import Files
from seaquilt.sources.store import ProductStore
from seaquilt.streaming import alerts, grids
from seaquilt.streaming import table as tables
from seaquilt.streaming.feed import FeedConfig
from seaquilt.streaming.table import BatchTable
from tests.support import (
    box,
    make_dataframe,
    polygon,
    make_effort_record,
    collect_row_set,
    write_daily_files,
    write_tables,
)

SINGLE_FILE_BATCH_FEED = FeedConfig(files_per_batch=1)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects one failure just before or after a product commit."""

    def inject_failure(version, after):
        original_create_text = Files.create_text
        pending_failures = [version]

        def failing_create_text(files, path, text):
            should_fail = pending_failures and version in path
            if after or not should_fail:
                original_create_text(files, path, text)
            if should_fail:
                raise InterruptedError(pending_failures.pop())

        monkeypatch.setattr(Files, "create_text", failing_create_text)

    return inject_failure


def test_runs_are_compacted_by_level_without_listing_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    store = ProductStore(spark, tmp_path)
    table = BatchTable(
        store,
        "counts",
        "year int, n long",
        grids.make_sum_combiner(["year"], "n"),
        ["year"],
    )

    def upsert_batch(batch_id):
        table.upsert(
            batch_id,
            make_dataframe(
                spark, [(2012, 1), (2013 + batch_id % 2, 1)], "year int, n long"
            ),
        )
        return 1 + len(store.get("counts").notes["holdings"])

    upsert_batch(0)
    with monkeypatch.context() as patch:
        patch.delattr(Files, "names")
        assert list(map(upsert_batch, [1, 1, 2, 3, 4])) == [1, 1, 2, 1, 2]
    expected_totals = [(2012, 5), (2013, 3), (2014, 2)]
    assert sorted(table.read().collect()) == expected_totals
    assert len(store.superseded("counts")) == len(store.versions("counts")) - 2
    table.compact()
    assert sorted(store.read("counts").collect()) == expected_totals


def test_small_batch_on_large_state_writes_only_changed_rows(spark, tmp_path):
    store = ProductStore(spark, tmp_path / "out")
    initial_records = [
        make_effort_record("2014-01-01", 0, cell / 10, cell + 1, 1)
        for cell in range(1500)
    ]
    new_records = [
        make_effort_record("2014-01-01", 0, lon, 1, 5, filed="2014-01-02")
        for lon in (0, -1)
    ]
    for records in (initial_records, new_records):
        write_daily_files(tmp_path, records)
        grid_df = grids.stream_monthly_grid(spark, tmp_path, store.root)
        daily_df = grids.stream_daily_totals(spark, tmp_path, store.root)
        grids.incremental_mean_yearly_effort(spark, tmp_path, store.root)
    expected_counts = {
        "monthly_grid": 2,
        "cell_year_totals": 2,
        "distinct_reports": 2,
        "vessel_days": 0,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    assert grid_df.count() == 1501 and daily_df.collect() == [
        (date(2014, 1, 1), 1502, 1500, 1510)
    ]


def test_compacting_feed_publishes_full_snapshot_as_current_version(spark, tmp_path):
    output_dir = tmp_path / "out"
    product_dir = tmp_path / "out" / "monthly_grid"
    for day, feed in (
        ("2014-01-01", FeedConfig()),
        ("2014-01-02", FeedConfig(compact=True)),
    ):
        write_daily_files(tmp_path, [make_effort_record(day, 0, 0, 1, 2)])
        grids.stream_monthly_grid(spark, tmp_path, output_dir, feed)
    current_path = product_dir / (product_dir / "_current").read_text()
    assert spark.read.parquet(str(current_path)).collect() == [(2014, 1, 0, 0, 4, 2)]

    write_daily_files(tmp_path, [make_effort_record("2014-01-03", 0, 0, 1, 1)])
    assert grids.stream_monthly_grid(spark, tmp_path, output_dir).collect() == [
        (2014, 1, 0, 0, 5, 3)
    ]


def test_upsert_raises_when_batch_id_resets(spark, tmp_path):
    table = BatchTable(ProductStore(spark, tmp_path), "ids", "id long")
    table.upsert(3, spark.range(1))
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.upsert(0, spark.range(1))


@pytest.mark.parametrize("after", [False, True])
def test_monthly_grid_counts_rows_exactly_once_across_restart(
    spark, tmp_path, stop_at, after
):
    records = [
        make_effort_record("2014-01-31", 0, 0, 1, 2),
        make_effort_record("2014-01-31", 1, 1, 1, None),
    ]
    second_batch_hours = {"2015-06-01": 1, "2014-01-02": 3}
    records += [
        make_effort_record(day, 0, 0, 1, hours, filed="2015-06-01")
        for day, hours in second_batch_hours.items()
    ]
    write_daily_files(
        tmp_path, records + [make_effort_record("2015-06-01", 99, 0, 1, 1)]
    )
    stop_at("monthly_grid/v00000002", after)
    with pytest.raises(StreamingQueryException):
        grids.stream_monthly_grid(
            spark, tmp_path, tmp_path / "out", SINGLE_FILE_BATCH_FEED
        )

    write_daily_files(tmp_path, [make_effort_record("2015-06-02", 0, 0, 1, 1)])
    grid_df = grids.stream_monthly_grid(
        spark, tmp_path, tmp_path / "out", SINGLE_FILE_BATCH_FEED
    )
    expected = [(2014, 1, 0, 0, 5, 2), (2014, 1, 1, 1, None, 1), (2015, 6, 0, 0, 2, 2)]
    assert sorted(grid_df.collect()) == expected
    quarantined_df = grids.quarantine_table(
        ProductStore(spark, tmp_path / "out")
    ).read()
    assert quarantined_df.select("lat_bin", "reason").collect() == [
        ("990", "invalid lat_bin")
    ]


def test_polling_feed_ingests_new_files_while_running(spark, tmp_path):
    table = BatchTable(ProductStore(spark, tmp_path / "out"), "seen", "n int")
    processed_files = Queue()

    def record_source_file(batch_df, _):
        processed_files.put(batch_df.first().source_file)

    write_daily_files(tmp_path, [make_effort_record("2014-01-01", 0, 0, 1, 1)])
    write_daily_files(
        tmp_path / "inbox", [make_effort_record("2014-01-02", 0, 0, 1, 1)]
    )
    feed = FeedConfig(poll_seconds=1)
    with ThreadPoolExecutor() as pool:
        pool.submit(
            feed.follow, feed.parsed_lines(spark, tmp_path), table, record_source_file
        )
        try:
            assert processed_files.get(timeout=120) == "2014-01-01.csv"
            new_file = "effort_raw/2014-01-02.csv"
            (tmp_path / new_file).hardlink_to(tmp_path / "inbox" / new_file)
            assert processed_files.get(timeout=120) == "2014-01-02.csv"
        finally:
            for query in spark.streams.active:
                query.stop()


@pytest.mark.parametrize("table", ["daily_totals", "distinct_reports"])
def test_daily_totals_deduplicate_and_exclude_rows_past_lateness_cutoff(
    spark, tmp_path, stop_at, table
):
    day = "2014-01-01"
    records = [make_effort_record(day, 0, 0, None, None)] * 2 + [
        make_effort_record(day, 0, 0, 1, 2)
    ]
    resent_reports = [(None, "NA"), (1, 2.0), (1, 3)]
    records += [
        make_effort_record(day, 0, 0, mmsi, hours, filed="2014-01-31")
        for mmsi, hours in resent_reports
    ]
    write_daily_files(
        tmp_path, records + [make_effort_record(day, 0, 0, 2, 50, filed="2014-02-01")]
    )
    stop_at(f"{table}/v00000002", after=False)
    with pytest.raises(StreamingQueryException):
        grids.stream_daily_totals(
            spark, tmp_path, tmp_path / "out", SINGLE_FILE_BATCH_FEED
        )

    totals_df = grids.stream_daily_totals(
        spark, tmp_path, tmp_path / "out", SINGLE_FILE_BATCH_FEED
    )
    assert totals_df.collect() == [(date(2014, 1, 1), 3, 1, 5)]
    late_df = grids.late_reports_table(ProductStore(spark, tmp_path / "out")).read()
    assert late_df.select("mmsi", "source_file").collect() == [(2, "2014-02-01.csv")]


def test_insert_unseen_deduplicates_and_is_idempotent_on_batch_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    monkeypatch.delattr(tables, "materialize")
    table = BatchTable(
        ProductStore(spark, tmp_path), "ids", "year int, id long", periods=["year"]
    )

    def insert_batch(batch_id, *ids):
        batch_df = make_dataframe(
            spark, [(2014, row_id) for row_id in ids], "year int, id long"
        )
        return sorted(
            (row.id for row in table.insert_unseen(batch_id, batch_df).collect()),
            key=str,
        )

    assert insert_batch(0, 1, 1, None) == [1, None]
    assert insert_batch(1, None, 2) == insert_batch(1, None, 2) == [2]
    assert insert_batch(2, 1, 2, 3) == insert_batch(2, 1, 2, 3) == [3]
    assert table.read().count() == 4


def test_late_row_merges_two_visits(spark, tmp_path):
    site = {
        "feature_id": 1,
        "wdpaid": CLOSURE.site,
        "geom": polygon(box(-175, -5, -170, -1)),
    }
    write_tables(tmp_path, mpa_polygons=[site])
    vessel_days = [
        (1, "2014-01-01"),
        (1, "2014-01-07"),
        (1, "2014-01-11"),
        (2, "2014-01-01"),
    ]
    write_daily_files(
        tmp_path,
        [make_effort_record(day, -3, -173, mmsi, 1) for mmsi, day in vessel_days],
    )
    assert alerts.stream_vessel_visits(spark, tmp_path, tmp_path / "out").count() == 4

    write_daily_files(
        tmp_path,
        [make_effort_record("2014-01-04", -3, -173, 1, None, filed="2016-01-01")],
    )
    assert sorted(
        alerts.stream_vessel_visits(spark, tmp_path, tmp_path / "out").collect()
    ) == [
        (1, date(2014, 1, 1), date(2014, 1, 7), 3, 2),
        (1, date(2014, 1, 11), date(2014, 1, 11), 1, 1),
        (2, date(2014, 1, 1), date(2014, 1, 1), 1, 1),
    ]


def test_alerts_require_active_site_and_are_deduplicated(spark, tmp_path):
    status_years = [(7, 2016), (7, 2014), (7, 2010), (8, 2015), (9, 0), (10, None)]
    sites = [
        {
            "feature_id": feature_id,
            "wdpaid": site_id,
            "status_yr": year,
            "geom": polygon(box(0, 0, 1, 1)),
        }
        for feature_id, (site_id, year) in enumerate(status_years)
    ]
    write_tables(tmp_path, mpa_polygons=sites)
    records = [
        make_effort_record("2014-01-01", 1, 1, mmsi, hours)
        for mmsi, hours in [(1, 2), (2, 0), (None, 2)]
    ]
    write_daily_files(
        tmp_path,
        records + [make_effort_record("2014-01-01", 0, 0, 1, 3, filed="2015-07-01")],
    )
    alerts_df = alerts.stream_mpa_incursions(
        spark, tmp_path, feed=SINGLE_FILE_BATCH_FEED
    )
    assert alerts_df.collect() == [(7, 1, date(2014, 1, 1), 5, 2, "2014-01-01.csv")]


def test_alerts_merge_on_read_only_for_vessel_days_spanning_batches(
    spark, tmp_path, monkeypatch
):
    original_merge = alerts.merge_alerts
    merge_inputs = []
    monkeypatch.setattr(
        alerts, "merge_alerts", lambda df: merge_inputs.append(df) or original_merge(df)
    )
    site = {"status_yr": 2010, "geom": polygon(box(0, 0, 1, 1))}
    write_tables(
        tmp_path, mpa_polygons=[site | {"feature_id": n, "wdpaid": n} for n in (1, 2)]
    )
    records = [make_effort_record("2014-01-01", 0, 0, mmsi, 1) for mmsi in (1, 2, 3)]
    write_daily_files(
        tmp_path,
        records + [make_effort_record("2014-01-01", 1, 1, 3, 1, filed="2014-02-01")],
    )
    alerts_df = alerts.stream_mpa_incursions(
        spark, tmp_path, feed=SINGLE_FILE_BATCH_FEED
    )
    assert sorted(alerts_df.collect()) == [
        (site_id, mmsi, date(2014, 1, 1), n, n, "2014-01-01.csv")
        for site_id in (1, 2)
        for mmsi, n in [(1, 1), (2, 1), (3, 2)]
    ]
    assert collect_row_set(merge_inputs[-1], "mmsi") == {(3,)}


def test_zone_effort_counts_distinct_vessels_across_batches(spark, tmp_path):
    eez = [(1, "", None, polygon(box(0, 0, 2, 1)))]
    ecoregions = [
        (name, "", "", polygon(box(x, 0, x + 1, 1))) for x, name in enumerate("ABC")
    ]
    write_tables(tmp_path, eez=eez, ecoregions=ecoregions)
    records = [
        make_effort_record("2014-01-01", 0.5, 1, 1, 2),
        make_effort_record("2014-01-02", 0.5, 2, 1, None),
    ]
    write_daily_files(
        tmp_path, records + [make_effort_record("2014-01-02", 0.5, 2, None, 1)]
    )
    totals_df = grids.stream_zone_effort(spark, tmp_path, feed=SINGLE_FILE_BATCH_FEED)
    assert collect_row_set(totals_df) == {
        ("NA", "A", 2014, 1, 2, 1, 1),
        ("NA", "B", 2014, 1, 3, 3, 1),
    }


def test_incremental_load_processes_each_file_exactly_once(spark, tmp_path, stop_at):
    def run_load():
        return grids.incremental_mean_yearly_effort(
            spark, tmp_path, tmp_path / "out"
        ).collect()

    records = [
        make_effort_record("2012-01-01", 0, 0, 1, 2),
        make_effort_record("2013-01-01", 0, 0, 1, 0),
    ]
    write_daily_files(tmp_path, records)
    assert run_load() == [(0, 0, 2, 1)]

    # Overwrite an already processed file only to verify that it is never read again.
    write_daily_files(tmp_path, [make_effort_record("2012-01-01", 0, 0, 1, 999)])
    write_daily_files(
        tmp_path, [make_effort_record("2012-05-01", 0, 0, 1, 4, filed="2014-01-01")]
    )
    stop_at("cell_year_totals/v00000002", after=False)
    with pytest.raises(InterruptedError):
        run_load()
    assert run_load() == run_load() == [(0, 0, 2, 3)]
