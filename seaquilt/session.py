"""SparkSession setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHAPE_BATCH_BYTES = 1 << 20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs checkpoint in every micro-batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A few jobs combined have more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and geometry operations cost far more per byte than Spark assumes, so split small
    # inputs into more partitions.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Their results do not depend on this tuning."""
    builder = SparkSession.builder.appName("seaquilt")
    if master:
        builder = builder.master(master)
    return builder.config(map=SETTINGS | (overrides or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    removed when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="seaquilt-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches of geometries to about 1 MB for Spark jobs started in this block.

    Spark's default is 10,000 rows or 64 MB. Each of a task's Python workers needs several times
    the batch size in memory and does not release it. The limit is a thread-local property,
    inherited by steps started with :func:`run_concurrently`. The session config is not modified,
    and a limit set there takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(BATCH_SETTING)
    sc.setLocalProperty(BATCH_SETTING, str(SHAPE_BATCH_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(BATCH_SETTING, previous_limit)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which suits very large, narrow DataFrames.

    The files remain until the shared folder is cleaned up.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads and return their results in order.

    Their Spark jobs share the cluster instead of running sequentially.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
