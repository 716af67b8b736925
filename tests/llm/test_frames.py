from pyspark.sql.functions import array_repeat, col, lit

from seaquilt.llm.columns import doc_key, prefix_scan
from seaquilt.llm.frames import bounded_sample, majority_labels, checkpoint_to_storage
from tests.llm.support import to_multiset
from tests.support import make_dataframe


def test_join_and_dedup_on_checkpointed_keys_shuffle_texts_once(spark, as_on_a_cluster):
    docs_df = spark.range(9).selectExpr("id", "'words' AS text")
    keyed_df = docs_df.withColumn("key", doc_key("id", "text"))
    deduped_df = keyed_df.join(
        checkpoint_to_storage(keyed_df.select("key")), "key"
    ).dropDuplicates(["key"])
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        to_multiset(bounded_sample(spark.range(0, 9000, 1, n), 500, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 500


def test_duplicate_labels_are_resolved_by_majority_vote(spark):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
    ]
    labels_df = majority_labels(
        make_dataframe(spark, votes, "doc_id long, good int"), "doc_id", "good"
    )
    assert to_multiset(labels_df) == to_multiset([(1, 1), (2, 0)])


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    ones_df = spark.range(20).select(
        array_repeat(lit(1), col("id").cast("int")).alias("ones")
    )
    totals = ones_df.select(prefix_scan(col("ones"), lambda a, b: a + b)).collect()
    assert [row[0] for row in totals] == [list(range(1, n + 1)) for n in range(20)]
