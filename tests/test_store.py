"""Tests for product publishing and shared folder resolution."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import asc_nulls_last
from seaquilt.session import CHECKPOINT_SETTING, get_shared_folder
from seaquilt.sources.store import ProductStore, read_typed_csv
from tests.support import box, make_dataframe, layer, polygon, collect_row_set


def test_only_successful_publish_supersedes_current_version(spark, tmp_path):
    store = ProductStore(spark, tmp_path)
    first_version = store.publish_table("numbers", spark.range(5))
    store.publish_table("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.publish_table(
            "numbers", spark.range(9).filter("assert_true(id < 8) IS NULL")
        )
    assert store.read("numbers").count() == 2
    assert first_version.read().count() == 5
    assert store.superseded("numbers") == [first_version.path]


def test_uncommitted_version_is_neither_read_nor_reused(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/numbers/v00000001")
    store = ProductStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    assert store.publish_table("numbers", spark.range(2)).version == "v00000002"


def test_product_with_different_stamp_is_stale(spark, tmp_path):
    ProductStore(spark, tmp_path, stamp="old").publish_table("numbers", spark.range(1))
    assert ProductStore(spark, tmp_path, stamp="new").latest("numbers") is None
    assert ProductStore(spark, tmp_path).latest("numbers") is not None


def test_layer_round_trip_preserves_schema_and_rows(spark, tmp_path):
    shapes_df = layer(spark, [polygon(box(0, 0, 1, 1)), polygon(), None])
    ProductStore(spark, tmp_path).publish_table("shapes", shapes_df)
    reloaded_df = ProductStore(spark, tmp_path).read("shapes")
    assert reloaded_df.schema == shapes_df.schema
    assert sorted(reloaded_df.collect()) == shapes_df.collect()


def test_external_reader_resolves_current_version_from_pointer_file(spark, tmp_path):
    store = ProductStore(spark, tmp_path)
    product_dir = tmp_path / "numbers"
    for row_count in (5, 2):
        store.publish_table("numbers", spark.range(row_count))
        assert (
            pq.read_table(product_dir / (product_dir / "_current").read_text()).num_rows
            == row_count
        )
    (product_dir / "_current").unlink()
    assert store.read("numbers").count() == 2


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.usefixtures("as_on_a_cluster")
def test_publish_csv_writes_sorted_single_file_or_part_files(
    spark, tmp_path, single_file
):
    df = make_dataframe(
        spark,
        [(None, 0.1), (30, None), (4, 1 / 3), (200, 2.0)],
        "id long, hours double",
    )
    sort_order = [asc_nulls_last("id")]
    product = ProductStore(spark, tmp_path).publish_csv(
        "rows", df, sort_order, single_file
    )
    files = sorted(Path(product.path).glob("*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert (len(files) == 1) == single_file
    assert [line.split(",")[0] for line in lines] == ["4", "30", "200", ""]
    assert collect_row_set(product.read()) == collect_row_set(df)


def test_na_and_empty_values_are_read_as_null(spark, tmp_path):
    (tmp_path / "grid.csv").write_text("year,hours\n2012,NA\n2013,\n2014,1.5\n")
    df = read_typed_csv(spark, str(tmp_path), "year int, hours double")
    assert collect_row_set(df) == {(2012, None), (2013, None), (2014, 1.5)}


def test_default_store_root_is_under_configured_checkpoint_dir(spark):
    assert ProductStore(spark).root.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
