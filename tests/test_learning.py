"""Tests for the machine learning models, evaluated on held-out vessels and months."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, sin

from seaquilt.plans import learning
from seaquilt.plans.cohort_sql import VESSEL_MONTH_PANEL
from seaquilt.plans.effort_sql import EFFORT_CTE
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_effort_record,
    to_pandas,
    collect_row_set,
    write_tables,
)

MONTHLY_EFFORT_SCHEMA = "mmsi long, geartype string, year int, month int, hours double"


def test_gear_classifier_beats_majority_baseline_on_holdout(spark, data_dir):
    predictions = to_pandas(learning.gear_type_classifier(spark, data_dir))
    holdout = predictions.query("split == 'test'")
    assert set(predictions["predicted"]) <= set(
        predictions.query("split == 'train'")["geartype"]
    )
    assert (holdout["mmsi"] % 5 == 0).all()
    baseline_accuracy = holdout["geartype"].value_counts(normalize=True).max()
    assert (
        holdout["predicted"] == holdout["geartype"]
    ).mean() >= baseline_accuracy + 0.2


def test_holdout_labels_do_not_leak_into_classifier(spark):
    features = {
        name: sin(col("id") * (i + 1)) for i, name in enumerate(learning.GEAR_FEATURES)
    }
    vessels_df = spark.range(60).withColumns(
        features | {"split": expr("IF(id < 40, 'train', 'test')")}
    )

    def predict(holdout_label):
        label_expr = f"IF(split = 'test', '{holdout_label}', IF(log_hours > 0, 'seine', 'trawl'))"
        labelled_df = vessels_df.withColumn("geartype", expr(label_expr))
        return collect_row_set(
            learning.with_predicted_gear(labelled_df), "id", "predicted"
        )

    assert predict("seine") == predict("harpoon")


@pytest.mark.parametrize(("gear", "expected"), [("seine", "seine"), (None, None)])
def test_models_handle_insufficient_training_data(spark, tmp_path, gear, expected):
    records = [make_effort_record("2014-01-01", 0, 0, mmsi, 1) for mmsi in (1, 2, 5)]
    vessels = [(1, "", gear, None, None), (5, "", "trawl", None, None)]
    data_dir = write_tables(tmp_path, effort_raw=records, vessels=vessels)
    assert collect_row_set(
        learning.gear_type_classifier(spark, data_dir), "predicted"
    ) == {(expected,)}
    assert (
        len(collect_row_set(learning.fleet_segments(spark, data_dir), "segment")) == 1
    )


def test_fleet_clusters_are_compact_and_converged(spark, data_dir, duck):
    segments = to_pandas(learning.fleet_segments(spark, data_dir))
    expected_features = duck.sql(f"""WITH {EFFORT_CTE}
        SELECT mmsi, ln(1 + coalesce(sum(fishing_hours), 0) / count(DISTINCT date)) AS log_hours,
               ln(count(*) / count(DISTINCT date)) AS log_points,
               count(*) FILTER (fishing_hours > 0) / count(*) AS fishing_share
        FROM effort WHERE mmsi IS NOT NULL GROUP BY ALL""")
    assert_same_rows(segments.drop(columns="segment"), expected_features)
    features = segments[list(learning.BEHAVIOUR_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(segments["segment"]).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (sq_distances.argmin(axis=1) == segments["segment"]).mean() >= 0.97
    within_cluster_sq_distances = sq_distances[
        np.arange(len(segments)), segments["segment"]
    ]
    assert within_cluster_sq_distances.sum() <= 0.3 * (scaled.to_numpy() ** 2).sum()


def test_predicted_hours_beat_median_baseline(spark, data_dir, duck):
    predictions = to_pandas(learning.counterfactual_effort(spark, data_dir))
    panel = duck.sql(VESSEL_MONTH_PANEL).df()
    is_scored = panel.eval("post and (in_cohort or mmsi % 5 == 0)")
    columns = ["mmsi", "year", "month", "hours"]
    assert_same_rows(predictions[columns], panel[is_scored][columns])
    assert predictions["predicted_hours"].between(0, 1e9).all()
    holdout = predictions.query("role == 'holdout'")
    baseline_mae = (holdout["hours"] - panel[~is_scored]["hours"].median()).abs().mean()
    assert (
        holdout["hours"] - holdout["predicted_hours"]
    ).abs().mean() <= 0.9 * baseline_mae


def test_unseen_vessels_fall_back_to_gear_or_fleet_estimate(spark):
    train_df = make_dataframe(
        spark,
        [(1, "seine", 2014, 1, 100), (2, "trawl", 2014, 1, 4)],
        MONTHLY_EFFORT_SCHEMA,
    )
    test_df = make_dataframe(
        spark, [(3, "seine", 2015, 1, 0), (4, None, 2015, 1, 0)], MONTHLY_EFFORT_SCHEMA
    )
    predictions_df = learning.with_predicted_hours(train_df, test_df)
    assert collect_row_set(predictions_df, "mmsi", "predicted_hours") == {
        (3, 100),
        (4, 36),
    }
    untrained_predictions_df = learning.with_predicted_hours(train_df.limit(0), test_df)
    assert collect_row_set(untrained_predictions_df, "predicted_hours") == {(None,)}
