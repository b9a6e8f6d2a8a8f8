"""Feature statistics across all leagues.

Each report unpivots the features into (feature, reading) rows and aggregates them in the same stage, so only
one partial aggregate per feature and task is shuffled. The results have a fixed number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from formcast.operators.features import LABEL, MODEL_INPUTS

DECILES = tuple(range(10, 100, 10))

# Means of equal values can differ by floating-point error; a relative range below this is treated as constant.
_RELATIVE_TOLERANCE = 1e-12


def compute_label_correlations(training_df: DataFrame) -> DataFrame:
    """Compute each feature's non-null count (``rows``) and Pearson correlation with the label (``corr``)."""
    stddev_product = stddev_pop("reading") * stddev_pop(LABEL)
    correlation = when(
        _is_non_constant("reading") & _is_non_constant(LABEL),
        try_divide(covar_pop("reading", LABEL), stddev_product),
    )
    unpivoted_df = _unpivot_features(training_df, keep=[LABEL]).withColumn(
        LABEL, when(isnotnull("reading"), col(LABEL))
    )
    return unpivoted_df.groupBy("feature").agg(
        count("reading").alias("rows"), correlation.alias("corr")
    )


def build_leakage_report(
    inclusive_df: DataFrame, point_in_time_df: DataFrame
) -> DataFrame:
    """Compare each feature's correlation with the label with and without the current match in its window."""
    inclusive_corr_df = compute_label_correlations(inclusive_df).toDF(
        "feature", "rows_inclusive", "corr_inclusive"
    )
    point_in_time_corr_df = compute_label_correlations(point_in_time_df).toDF(
        "feature", "rows_point_in_time", "corr_point_in_time"
    )
    return inclusive_corr_df.join(point_in_time_corr_df, "feature")


def profile_features(df: DataFrame) -> DataFrame:
    """Compute each feature's row count, null count, mean, standard deviation, minimum and maximum."""
    grouped = _unpivot_features(
        df.withColumn("is_row", lit(True)), keep=["is_row"]
    ).groupBy("feature")
    return grouped.agg(
        count("is_row").alias("row_count"),
        (count("is_row") - count("reading")).alias("null_count"),
        avg("reading").alias("mean_value"),
        stddev_pop("reading").alias("std_value"),
        F.min("reading").alias("min_value"),
        F.max("reading").alias("max_value"),
    )


def build_drift_report(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Profile the training and scoring sets to detect missing values and feature drift."""

    def profile_dataset(df: DataFrame, dataset_name: str) -> DataFrame:
        profile_df = profile_features(df)
        return profile_df.select(
            "feature", lit(dataset_name).alias("dataset"), *profile_df.columns[1:]
        )

    return profile_dataset(training_df, "training").unionByName(
        profile_dataset(scoring_df, "scoring")
    )


def estimate_feature_quantiles(
    df: DataFrame, percentiles: Sequence[int] = DECILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate each feature's percentiles using mergeable sketches, with a rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx(
        "reading", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles_df = (
        _unpivot_features(df)
        .groupBy("feature")
        .agg(count("reading").alias("value_count"), estimates.alias("found"))
    )
    exploded_percentiles = posexplode(
        lit(list(percentiles)).cast("array<bigint>")
    ).alias("place", "percentile")
    return quantiles_df.select("*", exploded_percentiles).selectExpr(
        "feature", "percentile", "value_count", "found[place] AS estimate"
    )


def _unpivot_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the features to long format, adding a null row for each so it is reported even if the input is empty."""
    numeric_df = df.selectExpr(
        *keep, *[f"CAST({name} AS double) AS {name}" for name in MODEL_INPUTS]
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(MODEL_INPUTS)).alias("feature")
    )
    unpivoted_df = numeric_df.unpivot(list(keep), MODEL_INPUTS, "feature", "reading")
    return unpivoted_df.unionByName(placeholder_df, allowMissingColumns=True)


def _is_non_constant(col_name: str) -> Column:
    return F.max(col_name) - F.min(col_name) > _RELATIVE_TOLERANCE * F.abs(
        F.max(col_name)
    )
