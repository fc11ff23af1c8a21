"""Column summaries for any DataFrame: nulls, duplicates, statistics, histograms and profiles."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    col,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType, StringType

from perkwise.functions.columns import Expression, column, alias_columns
from perkwise.operators.quantiles import (
    SKETCH_ACCURACY,
    unpivot_to_series,
    weighted_quantiles,
)
from perkwise.operators.ranking import most_frequent, top_n_per_group
from perkwise.sources import schemas
from perkwise.sources.sinks import create_local_df
from perkwise.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
FIVE_NUMBER_QUANTILES = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("user_id",)) -> list[str]:
    """Return the names of the numeric columns that are not in `exclude`."""
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    return [field.name for field in fields if field.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ("user_id",)) -> list[str]:
    """Return the names of the string columns that are not in `exclude`."""
    fields = [field for field in df.schema if isinstance(field.dataType, StringType)]
    return [field.name for field in fields if field.name not in exclude]


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null and non-null values of each column in a single scan."""
    count_exprs = (f"count(`{name}`) AS `{name}`" for name in df.columns)
    counts = df.selectExpr("count(*) AS _rows", *count_exprs)
    return counts.unpivot("_rows", None, "column_name", "present_values").selectExpr(
        "column_name", "_rows - present_values AS missing_values", "present_values"
    )


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with total_rows and duplicate_rows; first occurrences are not duplicates."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return row_counts.selectExpr(
        "coalesce(sum(_copies), 0) AS total_rows",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
    )


def describe_series(long_df: DataFrame, names: Sequence[Hashable]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each named `series`.

    Rows are pre-aggregated by `value`, so the input is read once and later scans are cheap.
    """
    value_counts = materialize(
        long_df.groupBy("series", "value").agg(count("*").alias("weight"))
    )
    quantiles = weighted_quantiles(
        value_counts, list(product(names, FIVE_NUMBER_QUANTILES.values()))
    )
    quantiles_df = create_local_df(
        long_df.sparkSession,
        [
            (
                name,
                *(quantiles[name, level] for level in FIVE_NUMBER_QUANTILES.values()),
            )
            for name in names
        ],
        schemas.to_ddl(
            {
                "series": value_counts.dtypes[0][1],
                **dict.fromkeys(FIVE_NUMBER_QUANTILES, "double"),
            }
        ),
    )
    # Centre values on the median so the variance does not lose precision at large offsets.
    agg_exprs = {
        "n": "coalesce(sum(weight), 0)",
        "shift": "sum(weight * (value - p50)) / sum(weight)",
        "squares": "sum(weight * pow(value - p50, 2))",
    }
    moments = (
        value_counts.join(broadcast(quantiles_df), "series")
        .groupBy("series")
        .agg(*alias_columns(agg_exprs))
    )
    return quantiles_df.join(moments, "series", "left").selectExpr(
        "series",
        "coalesce(n, 0) AS non_null_count",
        "p50 + shift AS mean_value",
        "sqrt(try_divide(greatest(squares - n * shift * shift, 0), n - 1)) AS std_value",
        *FIVE_NUMBER_QUANTILES,
    )


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Apply `describe_series` to every numeric column, returning one row per column_name."""
    columns = numeric_columns(df)
    stats = describe_series(unpivot_to_series(df, columns), columns)
    return stats.withColumnRenamed("series", "column_name")


def approx_describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Like `describe_numeric_columns`, but with approximate quartiles, one scan and no shuffle."""

    def build_stats_struct(name: str) -> Column:
        value = col(name).cast("double")
        quartiles = percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)
        stat_exprs = {
            "column_name": lit(name),
            "non_null_count": count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            **{quartile: quartiles[i] for i, quartile in enumerate(QUARTILES)},
            "max_value": F.max(value),
        }
        return struct(*alias_columns(stat_exprs))

    stats = df.agg(
        array(*map(build_stats_struct, numeric_columns(df))).alias("columns")
    )
    return stats.select(inline("columns"))


def describe_text_columns(df: DataFrame) -> DataFrame:
    """Return the non-null count, distinct count and mode of each text column."""
    columns = text_columns(df)
    long_df = df.unpivot([], columns, "column_name", "value").where("value IS NOT NULL")
    names_df = create_local_df(df.sparkSession, zip(columns), "column_name string")
    stats = names_df.join(
        _aggregate_text_stats(long_df, "column_name"), "column_name", "left"
    )
    return stats.fillna(0, ["non_null_count", "distinct_count"])


def describe_columns(df: DataFrame) -> DataFrame:
    """Union the numeric and text column statistics; other columns get only a non-null count."""
    df = df.drop("user_id")
    other_df = df.drop(*numeric_columns(df), *text_columns(df))
    stats = describe_numeric_columns(df)
    if text_columns(df):
        stats = describe_text_columns(df).unionByName(stats, allowMissingColumns=True)
    if other_df.columns:
        counts = count_missing_values(other_df).selectExpr(
            "column_name", "present_values non_null_count"
        )
        stats = stats.unionByName(counts, allowMissingColumns=True)
    return stats


def segment_means(users: DataFrame, *segment_cols: str) -> DataFrame:
    """Return n_users and the mean of every numeric feature, grouped by `segment_cols`."""
    means = {
        name: avg(name) for name in numeric_columns(users, ("user_id", *segment_cols))
    }
    return users.groupBy(*segment_cols).agg(
        count("*").alias("n_users"), *alias_columns(means)
    )


def text_profiles(users: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Return cluster_users and the mode of every text column, grouped by `segment_cols`."""
    attributes = text_columns(users, ("user_id", *segment_cols))
    long_df = users.unpivot(list(segment_cols), attributes, "attribute", "value")
    grouped_counts = (
        long_df.groupBy(*long_df.columns).count().groupBy(*segment_cols, "attribute")
    )
    modes = grouped_counts.agg(
        F.sum("count").alias("size"), most_frequent("value", "count").alias("mode")
    )
    pivot_exprs = {
        x: F.max(when(col("attribute") == x, col("mode"))) for x in attributes
    }
    return modes.groupBy(*segment_cols).agg(
        F.max("size").alias("cluster_users"), *alias_columns(pivot_exprs)
    )


def segment_modes(users: DataFrame, segment_col: str) -> DataFrame:
    """Return the mode and its count for each segment and text attribute."""
    attributes = text_columns(users, ("user_id", segment_col))
    long_df = users.unpivot(segment_col, attributes, "attribute", "value")
    return _aggregate_text_stats(long_df, segment_col, "attribute").drop(
        "non_null_count", "distinct_count"
    )


def distinguishing_features(
    users: DataFrame, segment_col: str, top_n: int
) -> DataFrame:
    """Return each segment's `top_n` features, ranked by the absolute z-score of the segment mean.

    Features must not contain nulls. The signed z-score is returned as `deviations`.
    """
    long_df = unpivot_to_series(
        users, numeric_columns(users, ("user_id", segment_col)), by=[segment_col]
    )
    segment_stats = long_df.groupBy(segment_col, col("series").alias("feature")).agg(
        count("*").alias("size"),
        avg("value").alias("segment_mean"),
        var_pop("value").alias("variance"),
    )

    def weighted_mean(value: Column) -> Column:
        feature_window = Window.partitionBy("feature")
        return F.sum(value * col("size")).over(feature_window) / F.sum("size").over(
            feature_window
        )

    mean_diff = col("segment_mean") - col("overall_mean")
    z_scores = (
        segment_stats.withColumn("overall_mean", weighted_mean(col("segment_mean")))
        .withColumn("deviation", sqrt(weighted_mean(col("variance") + mean_diff**2)))
        .where("deviation > 1e-12 * abs(overall_mean)")
        .withColumn("deviations", mean_diff / col("deviation"))
    )
    # Round so that equivalent features tie despite floating-point error.
    order = [F.round(F.abs("deviations"), 9).desc(), "feature"]
    ranked = top_n_per_group(z_scores, segment_col, order, top_n)
    return ranked.select(
        segment_col, "place", "feature", "segment_mean", "overall_mean", "deviations"
    )


def histogram(df: DataFrame, value: Expression, bins: int, count_col: str) -> DataFrame:
    """Count integer values in equal-width bins from min to max, including empty bins.

    The maximum falls in the last bin. If all values are equal, the range is one unit wide.
    """
    values = df.select(column(value).cast("bigint").alias("value")).where(
        "value IS NOT NULL"
    )
    value_counts = materialize(values.groupBy("value").count())
    low, high = value_counts.agg(F.min("value"), F.max("value")).first()
    schema = "bin_number int, lower_edge double, upper_edge double"
    if low is None:
        return create_local_df(df.sparkSession, [], f"{schema}, {count_col} bigint")
    if low == high:
        low, high, bin_index = low - 0.5, high + 0.5, lit(bins // 2)
    else:
        bin_index = call_function("div", (col("value") - low) * bins, lit(high - low))
        bin_index = least(bin_index, lit(bins - 1)).cast("int")
    edges = [low + (high - low) * i / bins for i in range(bins + 1)]
    all_bins = create_local_df(
        df.sparkSession, zip(range(bins), edges, edges[1:]), schema
    )
    bin_counts = value_counts.withColumn("bin_number", bin_index).groupBy("bin_number")
    bin_counts = bin_counts.agg(F.sum("count").alias(count_col))
    return all_bins.join(bin_counts, "bin_number", "left").fillna(0, [count_col])


def _aggregate_text_stats(long_df: DataFrame, *keys: str) -> DataFrame:
    value_counts = long_df.groupBy(*keys, "value").agg(count("value").alias("holders"))
    agg_exprs = {
        "non_null_count": F.sum("holders"),
        "distinct_count": count("value"),
        "top_value": most_frequent("value", "holders"),
        "top_count": F.max("holders"),
    }
    return value_counts.groupBy(*keys).agg(*alias_columns(agg_exprs))
