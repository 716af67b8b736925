"""Vessel behaviour models used to find comparable controls for the displaced vessels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    log,
    log1p,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from seaquilt.functions.periods import day_bitmask
from seaquilt.functions.totals import sum_or_zero
from seaquilt.jobs import job
from seaquilt.plans import cohort
from seaquilt.plans.study import CLOSURE, Closure
from seaquilt.session import materialize
from seaquilt.sources.effort import read_effort
from seaquilt.sources.tables import read_table

BEHAVIOUR_FEATURES = ("log_hours", "log_points", "fishing_share")
GEAR_FEATURES = (
    *BEHAVIOUR_FEATURES,
    "typical_hours",
    "hours_spread",
    "latitude",
    "log_length",
    "log_tonnage",
)

# Hold out one in every N vessels from training for model evaluation.
_HOLDOUT_MODULUS = 5
# Prior weight in months: with a longer history, a vessel's mean outweighs its gear type's mean.
_PRIOR_MONTHS = 2
_MIN_STDDEV = 1e-12
_SEED = 7


def build_behaviour_features(effort: DataFrame) -> DataFrame:
    """Compute daily fishing intensity and location features for each vessel with an MMSI."""
    log_hours = when(col("fishing_hours") > 0, log1p("fishing_hours"))
    agg_exprs = {
        "days": bit_count(day_bitmask()),
        "points": count("*"),
        "hours": sum_or_zero("fishing_hours"),
        "fished": count(log_hours),
        "logs": F.sum(log_hours),
        "squares": F.sum(log_hours * log_hours),
        "latitudes": F.sum(F.abs("lat")),
    }
    return (
        effort.filter("mmsi IS NOT NULL")
        .groupBy(*cohort.VESSEL_MONTH_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy("mmsi")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .selectExpr(
            "mmsi",
            "log1p(hours / days) AS log_hours",
            "ln(points / days) AS log_points",
            "fished / points AS fishing_share",
            "try_divide(logs, fished) AS typical_hours",
            "try_divide(sqrt(abs(fished * squares - logs * logs)), fished) AS hours_spread",
            "latitudes / points AS latitude",
        )
    )


def standardize_features(vessels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector of z-scores. Nulls and constant columns map to 0."""
    moments = vessels.select(*(struct(avg(c), stddev_pop(c)) for c in columns)).first()
    scaled = [
        zeroifnull((col(name) - mean) / sd) if (sd or 0) > _MIN_STDDEV else lit(0.0)
        for name, (mean, sd) in zip(columns, moments)
    ]
    return vessels.withColumn("features", array_to_vector(array(*scaled)))


def with_segments(vessels: DataFrame, n_segments: int) -> DataFrame:
    """Add a ``segment`` column by running k-means on :data:`BEHAVIOUR_FEATURES`."""
    vessels = materialize(vessels)
    if vessels.isEmpty():
        return vessels.withColumn("segment", lit(0))
    features_df = standardize_features(vessels, BEHAVIOUR_FEATURES)
    kmeans = KMeans(
        k=n_segments, seed=_SEED, maxIter=100, tol=1e-2, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def with_predicted_gear(vessels: DataFrame) -> DataFrame:
    """Add the ``predicted`` gear type, fitted on :data:`GEAR_FEATURES` in the 'train' split."""
    features_df = standardize_features(materialize(vessels), GEAR_FEATURES)
    train_df = features_df.filter("split = 'train'")
    gear_types = train_df.agg(sort_array(collect_set("geartype"))).first()[0]
    class_names = lit(gear_types).cast("array<string>")
    if len(gear_types) < 2:
        return features_df.select(
            *vessels.columns, get(class_names, 0).alias("predicted")
        )
    labelled_df = train_df.withColumn(
        "label", array_position(class_names, col("geartype")) - 1
    )
    model = LogisticRegression(family="multinomial", regParam=0.005, tol=1e-4).fit(
        labelled_df
    )
    predicted = class_names[col("prediction").cast("int")].alias("predicted")
    return model.transform(features_df).select(*vessels.columns, predicted)


def with_predicted_hours(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to ``scoring_df`` using only vessel ID, gear type and month.

    Models the square root of hours as a vessel effect plus a month effect. Vessel effects are
    shrunk towards the gear type's mean, which is also the fallback for vessels unseen in training.
    """
    sqrt_hours = sqrt("hours")
    residual = sqrt_hours - avg(sqrt_hours).over(Window.partitionBy("mmsi"))
    month_effects = (
        train_df.withColumn("surprise", residual)
        .groupBy("year", "month")
        .agg(avg("surprise").alias("month_effect"))
    )
    vessel_effects = (
        train_df.join(month_effects, ["year", "month"])
        .groupBy("mmsi", "geartype")
        .agg(
            avg(sqrt_hours - col("month_effect")).alias("own"),
            count("*").alias("n_months"),
        )
    )
    vessel_effects = materialize(vessel_effects)
    gear_means = vessel_effects.groupBy("geartype").agg(avg("own").alias("usual"))
    prior = coalesce("usual", lit(vessel_effects.agg(avg("own")).first()[0]))
    weight = col("n_months") / (col("n_months") + _PRIOR_MONTHS)
    sqrt_pred = (
        prior + zeroifnull(weight * (col("own") - prior)) + zeroifnull("month_effect")
    )
    hours = when(sqrt_pred < 0, 0.0).otherwise(sqrt_pred * sqrt_pred)
    return (
        scoring_df.join(vessel_effects.drop("geartype"), "mmsi", "left")
        .join(gear_means, "geartype", "left")
        .join(month_effects, ["year", "month"], "left")
        .select(*scoring_df.columns, hours.alias("predicted_hours"))
    )


def _is_holdout() -> Column:
    return col("mmsi") % _HOLDOUT_MODULUS == 0


@job
def fleet_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 6
) -> DataFrame:
    """Cluster vessels by fishing intensity."""
    features_df = build_behaviour_features(read_effort(spark, data_dir)).select(
        "mmsi", *BEHAVIOUR_FEATURES
    )
    return with_segments(features_df, n_segments)


@job
def gear_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict gear type from behaviour and size so that unlabelled vessels can serve as controls.

    Labelled vessels whose MMSI is divisible by five are held out as the ``test`` split for
    evaluating accuracy.
    """
    split = when(col("geartype").isNull(), "unlabelled").when(_is_holdout(), "test")
    vessels = (
        build_behaviour_features(read_effort(spark, data_dir))
        .join(read_table(spark, data_dir, "vessels"), "mmsi", "left")
        .withColumns({"log_length": log("length_m"), "log_tonnage": log("tonnage")})
        .withColumn("split", split.otherwise("train"))
    )
    return with_predicted_gear(vessels).select("mmsi", "split", "geartype", "predicted")


@job
def counterfactual_effort(
    spark: SparkSession, data_dir: str, closure: Closure = CLOSURE
) -> DataFrame:
    """Predict the displaced vessels' fishing hours had the site stayed open.

    Also scores the post-closure months of a holdout set of control vessels to measure model error.
    """
    role = when(col("in_cohort"), "treated").when(_is_holdout(), "holdout")
    panel = materialize(
        cohort.read_panel(spark, data_dir, closure)
        .join(read_table(spark, data_dir, "vessels"), "mmsi", "left")
        .withColumn("role", when(col("post"), role))
        .select(*cohort.VESSEL_MONTH_KEY, "role", "hours", "geartype")
    )
    predictions = with_predicted_hours(
        panel.filter("role IS NULL"), panel.filter("role IS NOT NULL")
    )
    return predictions.drop("geartype")
