"""Incremental line-level deduplication across documents.

The hashes of all previously seen lines are stored in sorted runs. Each batch is merge-joined
against the runs, and its new hashes are written as a new run. Runs are bucketed tables, so the join
shuffles only the batch's hashes, regardless of index size. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from seaquilt.llm.columns import ascii_lower, doc_key, hash128, let, text_or_empty
from seaquilt.llm.frames import checkpoint_to_storage, left_join_lookup
from seaquilt.operators.evaluation import pushdown_barrier
from seaquilt.session import new_scratch_folder
from seaquilt.sources.files import Files

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH = ("high", "low")
_RUN_SCHEMA = "high long, low long, owner long"


class Run(NamedTuple):
    name: str
    level: int


class LineIndex:
    """An LSM-style index from line hash to owning document, stored as sorted runs under ``root``.

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at
    the next, so the run count grows logarithmically with the batch count. A change is committed by
    writing its manifest, so a failed batch leaves the index unchanged. ``buckets`` is fixed by the
    first batch and should be sized for the final index. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("compaction needs a fanout of at least 2")
        self._spark = spark
        self._files = Files(spark)
        self._fanout = fanout
        self.root = str(root).rstrip("/") if root else new_scratch_folder(spark)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[Run] = []
        names = self._files.names(f"{self.root}/manifests")
        self._version = max((int(name) for name in names if name.isdigit()), default=0)
        if self._version:
            manifest = json.loads(
                self._files.read_text(self._manifest_path(self._version))
            )
            self.buckets = manifest["buckets"]
            self.runs = [Run(*run) for run in manifest["runs"]]

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of ``(high, low, owner)`` entries and return the accepted ones.

        Each hash is assigned to its smallest owner id, unless it is already indexed under another
        owner. An owner can resubmit its own hashes, so replaying a batch returns the same result.
        """
        entries = lines.groupBy(*_HASH).agg(F.min("owner").alias("owner"))
        # Without the barrier, the joins would be pushed below the repartition and shuffle the runs.
        owner = pushdown_barrier(col("owner"))
        entries = entries.repartition(self.buckets, *_HASH).withColumn("owner", owner)
        for run in self.runs:
            existing = self._bucketed(run).hint("merge")
            same_hash = [entries[name] == existing[name] for name in _HASH]
            different_owner = ~entries["owner"].eqNullSafe(existing["owner"])
            entries = entries.join(existing, [*same_hash, different_owner], "left_anti")
        new_run = self._write(entries, level=0)
        self._commit(self._compacted([*self.runs, new_run]))
        return self._entries([new_run])

    def superseded(self) -> list[str]:
        """Return the run paths that later batches no longer need, for storage cleanup."""
        unused = set(self._files.names(f"{self.root}/runs")) - {
            run.name for run in self.runs
        }
        return [self._run_path(name) for name in sorted(unused)]

    def _compacted(self, runs: list[Run]) -> list[Run]:
        level = 0
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self._fanout
        ):
            entries = (
                self._entries(level_runs).repartition(self.buckets, *_HASH).distinct()
            )
            merged = self._write(entries, level + 1)
            runs, level = [run for run in runs if run not in level_runs] + [
                merged
            ], level + 1
        return runs

    def _write(self, entries: DataFrame, level: int) -> Run:
        run = Run(f"lines_{uuid.uuid4().hex}", level)
        writer = entries.write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH)
        writer.saveAsTable(run.name, "parquet", path=self._run_path(run.name))
        self._forget(run.name)
        return run

    def _entries(self, runs: list[Run]) -> DataFrame:
        paths = (self._run_path(run.name) for run in runs)
        return self._spark.read.schema(_RUN_SCHEMA).parquet(*paths)

    def _bucketed(self, run: Run) -> DataFrame:
        name = f"lines_{uuid.uuid4().hex}"
        location = self._run_path(run.name).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) "
            f"SORTED BY (high, low) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self._spark.table(name)
        self._forget(name)
        return entries

    def _forget(self, table: str) -> None:
        """Drop the catalog entry needed for bucketing. The table is external, so files remain."""
        self._spark.sql(f"DROP TABLE {table}")

    def _commit(self, runs: list[Run]) -> None:
        manifest = json.dumps({"buckets": self.buckets, "runs": runs})
        self._files.create_text(self._manifest_path(self._version + 1), manifest)
        self.runs, self._version = runs, self._version + 1

    def _run_path(self, name: str) -> str:
        return f"{self.root}/runs/{name}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:08d}"


def drop_duplicate_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 10,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the document that owns it.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A to Z.
    Lines shorter than ``min_length`` code points are always kept. A line's owner is the one
    recorded in ``index`` by an earlier call, or else the smallest document id that contains it.
    Documents are indexed in ``batches`` ascending id ranges, which does not affect the result.

    Adds ``n_lines`` (the count before deduplication) and ``dropped_lines`` (zero-based). Null or
    empty text counts as one empty line and is left unchanged. An owner keeps all its copies of a
    line. Rows that share an id count as one document, as do all null-id rows, which sort last.
    """
    index = index or LineIndex(docs.sparkSession)
    key = doc_key(id_col, text_col)
    text = text_or_empty(text_col)
    texts = docs.select(pushdown_barrier(key).alias("key"), text.alias("text"))
    lines = checkpoint_to_storage(_hash_lines(texts, min_length))
    accepted = [
        index.add(lines.filter(in_batch))
        for in_batch in _id_range_filters(lines, batches)
    ]
    accepted = reduce(DataFrame.unionByName, accepted)
    join_condition = [
        lines[name].eqNullSafe(accepted[name]) for name in accepted.columns
    ]
    duplicates = lines.join(accepted, join_condition, "left_anti").groupBy("key")
    duplicates = checkpoint_to_storage(
        duplicates.agg(sort_array(collect_set("line_no")).alias("dropped_lines"))
    )

    dropped = col("dropped_lines")

    def join_kept_lines(parts: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(parts) - 1), dropped)
        return array_join(transform(kept_indices, lambda line_no: parts[line_no]), "\n")

    deduplicated_text = when(
        dropped.isNotNull(), let(split(text, "\n"), join_kept_lines)
    )
    return left_join_lookup(docs, key, duplicates).withColumns(
        {
            "n_lines": size(split(text, "\n")).cast("long"),
            "dropped_lines": coalesce(dropped, array()),
            text_col: coalesce(deduplicated_text, col(text_col)),
        }
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    numbered = posexplode(split(ascii_lower(col("text")), "\n")).alias(
        "line_no", "line"
    )
    line = btrim("line", lit(_WHITE_SPACE))
    lines = texts.select("key", numbered).filter(length(line) >= min_length)
    hashed = lines.select("key", "line_no", hash128(line).alias("hash"))
    return hashed.select("key", "line_no", "hash.*", col("key.id").alias("owner"))


def _id_range_filters(lines: DataFrame, n_batches: int) -> list[Column]:
    """Return filters that split the lines into roughly equal batches by ascending owner id."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        lines.agg(percentile_approx("owner", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    owner = col("owner")
    remaining = lit(True)
    filters = []
    for bound in sorted(set(bounds or ())):
        filters.append(remaining & (owner <= bound))
        remaining = owner > bound
    return [*filters, remaining | owner.isNull()]
