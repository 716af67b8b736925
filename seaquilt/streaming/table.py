"""A log-structured table with exactly-once batch writes whose cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, every, lit
from pyspark.sql.types import StructType

from seaquilt.operators.evaluation import broadcast_if_small
from seaquilt.session import materialize
from seaquilt.sources.store import ProductStore

# Number of runs at one level that triggers compaction into a single run at the next level.
FAN_IN = 8


class BatchTable:
    """A product whose versions are LSM-style *runs*: one batch's changes, or compacted runs.

    ``combine`` reduces rows in the table's schema to one per key and must be associative. It is
    applied across all active runs at read time (merge-on-read). Each row is therefore rewritten
    only once per level, and the number of runs grows logarithmically with the number of batches.

    The latest version records the last committed batch ID and the active runs. An interrupted batch
    has no visible effect, and replaying a committed batch is a no-op. Only the most recent batch
    can be replayed, so an earlier ID raises an error.

    Files are sorted by the date columns in ``periods`` to enable data skipping.

    ``subject`` lists non-null key columns whose values rarely repeat across batches. If it is set,
    reads combine only the rows whose key appears in multiple runs.
    """

    def __init__(
        self,
        store: ProductStore,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        periods: Sequence[str] = (),
        subject: Sequence[str] = (),
    ):
        self.spark = store.spark
        self.folder = store.folder(name)
        self._store = store
        self._name = name
        self._combine = combine
        self._periods = periods
        self._schema = StructType.fromDDL(schema)
        self._subject = list(subject)

    def notes(self) -> dict[str, Any]:
        """Return the last committed ``batch`` ID and the metadata recorded with it."""
        return self._state()[0]

    def read(self) -> DataFrame:
        runs = self._state()[1]
        df, keys = self._rows(runs), self._subject
        if len(runs) <= 1:
            return df
        if not keys:
            return self._combine(df)
        keys_per_run = (self._rows([run]).select(*keys).distinct() for run in runs)
        run_counts_df = reduce(DataFrame.union, keys_per_run).groupBy(*keys).count()
        repeated_keys_df = broadcast_if_small(
            run_counts_df.filter("count > 1").drop("count")
        )
        merged_df = self._combine(df.join(repeated_keys_df, keys, "semi"))
        return (
            df.join(repeated_keys_df, keys, "anti")
            .unionByName(merged_df)
            .select(*df.columns)
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct rows not yet in the table, scanning only the matching periods."""
        incoming_df = materialize(rows.to(self._schema).distinct())
        stored_df = self._rows(self._state()[1]).filter(
            self._in_periods_of(incoming_df)
        )
        join_condition = [
            incoming_df[name].eqNullSafe(stored_df[name]) for name in self._schema.names
        ]
        return materialize(incoming_df.join(stored_df, join_condition, "anti"))

    def upsert(self, batch: int, changes_df: DataFrame, **notes: Any) -> None:
        """Merge changes into the table by appending them as a new run."""
        last_notes, runs = self._state()
        if self._is_due(batch, last_notes):
            notes = notes | {"batch": batch}
            self._compact_levels(self._add_run(changes_df, 0, runs, notes), notes)

    def insert_unseen(self, batch: int, rows: DataFrame) -> DataFrame:
        """Insert the distinct rows not yet in the table and return the inserted rows.

        Existing runs are compacted before the insert, so a replayed batch returns the same rows.
        """
        last_notes, runs = self._state()
        if self._is_due(batch, last_notes):
            runs = self._compact_levels(runs, last_notes)
            incoming_df = rows.to(self._schema)
            stored_df = self._rows(runs).filter(
                self._in_periods_of(incoming_df) if runs else lit(False)
            )
            union_df = incoming_df.selectExpr("*", "true AS _new").union(
                stored_df.selectExpr("*", "false")
            )
            distinct_df = union_df.groupBy(*incoming_df.columns).agg(
                every("_new").alias("_new")
            )
            self._add_run(
                distinct_df.filter("_new").drop("_new"), 0, runs, {"batch": batch}
            )
        return self._store.read(self._name)

    def compact(self) -> None:
        """Compact all runs into a single version that external tools can read as the full table."""
        notes, runs = self._state()
        if len(runs) > 1:
            self._add_run(self._rows(runs), max(runs.values()) + 1, {}, notes)

    def _is_due(self, batch: int, last_notes: dict[str, Any]) -> bool:
        if batch < last_notes["batch"]:
            raise RuntimeError(
                f"{self.folder} is past batch {batch}; was its checkpoint lost?"
            )
        return batch > last_notes["batch"]

    def _compact_levels(
        self, runs: dict[str, int], notes: dict[str, Any]
    ) -> dict[str, int]:
        level = 0
        while len(level_runs := [run for run in runs if runs[run] == level]) >= FAN_IN:
            retained_runs, level = {
                run: runs[run] for run in runs if run not in level_runs
            }, level + 1
            runs = self._add_run(self._rows(level_runs), level, retained_runs, notes)
        return runs

    def _state(self) -> tuple[dict[str, Any], dict[str, int]]:
        """Return the last batch's metadata and a mapping from each active run to its level."""
        latest = self._store.latest(self._name)
        if latest is None:
            return {"batch": -1}, {}
        notes = dict(latest.notes)
        if "level" not in notes:
            raise RuntimeError(
                f"{self.folder} has an older layout; load it into a new folder"
            )
        runs = notes.pop("holdings") | {latest.version: notes.pop("level")}
        return notes, runs

    def _rows(self, runs: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{run}" for run in runs]
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _in_periods_of(self, rows: DataFrame) -> Column:
        predicate = lit(True)
        if self._periods:
            period_values = rows.agg(*map(collect_set, self._periods)).first()
            for name, values in zip(self._periods, period_values):
                predicate &= col(name).isin(values)
        return predicate

    def _add_run(
        self,
        rows: DataFrame,
        level: int,
        retained_runs: dict[str, int],
        notes: dict[str, Any],
    ) -> dict[str, int]:
        run_df = self._combine(rows).to(self._schema)
        if self._periods:
            run_df = run_df.sortWithinPartitions(*self._periods)
        product = self._store.publish_table(
            self._name, run_df, level=level, holdings=retained_runs, **notes
        )
        return retained_runs | {product.version: level}
