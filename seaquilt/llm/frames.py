"""DataFrame helpers for checkpointing, sampling training data and joining results back to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from seaquilt.operators.evaluation import pushdown_barrier
from seaquilt.session import new_scratch_folder

_HASH_BUCKETS = 1 << 53


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    Like a Spark checkpoint, the result survives executor loss. It is also compressed, supports
    column pruning, and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes, regardless of partitioning.

    Rows are pre-filtered by hash so the final task receives only slightly more than ``max_rows``.
    """
    hash_fraction = pmod(xxhash64(*keys), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    sample_fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_fraction < sample_fraction)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def majority_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return the majority binary ``label`` for each ``id``, ignoring nulls and dropping ties."""
    votes = labels.groupBy(col(id_col).cast("long").alias("id")).agg(
        avg(col(label_col).cast("int")).alias("vote")
    )
    majority_votes = votes.filter("id IS NOT NULL AND vote <> 0.5")
    return majority_votes.select("id", (col("vote") > 0.5).cast("int").alias("label"))


def unique_column_name(*dfs: DataFrame) -> str:
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct expression once per row and add its fields as columns."""
    temp_col = unique_column_name(df)
    with_struct = df.withColumn(temp_col, pushdown_barrier(struct_expr))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def left_join_lookup(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup`` on its ``key`` column, which must be unique. Unmatched rows get nulls."""
    temp_col = unique_column_name(df, lookup)
    keyed = df.withColumn(temp_col, join_key).drop(*lookup.drop("key").columns)
    return keyed.join(lookup.withColumnRenamed("key", temp_col), temp_col, "left").drop(
        temp_col
    )
