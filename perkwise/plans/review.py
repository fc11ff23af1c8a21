"""Review a saved comparison of clustering methods without refitting the models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct

from perkwise.features import profile
from perkwise.features.cohort import Cohort
from perkwise.features.totals import UserTotals
from perkwise.operators import summaries
from perkwise.operators.skew import skew_aware_join
from perkwise.plans.cluster_views import aggregate_scatter_markers
from perkwise.plans.clusters import read_features, read_labels
from perkwise.plans.comparison import METRICS_SCHEMA, compare_clustering_methods
from perkwise.sources.sinks import read_csv, create_local_df, write_table
from perkwise.sources.warehouse import Source
from perkwise.workspace import run_concurrently, materialize, resolve_output_folder


def saved_run_review(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Review the comparison saved in `run_dir`, running a new one first if none is given.

    Categorical user attributes are read from `source`. See `review_run` for the output.
    """
    folder = resolve_output_folder(spark, output_dir, "saved_run_review")
    totals = UserTotals(Cohort.of(spark, source))
    tasks = [partial(materialize, totals.select(profile.categorical_features(totals)))]
    if run_dir is None:
        run_dir = f"{folder}/run"
        tasks.append(partial(compare_clustering_methods, spark, source, run_dir))
    return review_run(run_dir, run_concurrently(spark, *tasks)[0], folder)


def review_run(run_dir: str, attributes: DataFrame, output_dir: str) -> DataFrame:
    """Return the cluster, metrics, 2-D coordinates and cluster profile per saved method and user.

    The run's files are not modified. Writes `numeric_profiles`, `text_profiles` and `scatter` plot
    markers to `output_dir` for every method and cluster, including noise.

    Args:
        attributes: user_id and any string columns. Users missing from it get null attributes.

    Raises:
        ValueError: if a user does not have exactly one label for each method.
    """
    spark = attributes.sparkSession
    metric_rows = read_csv(spark, f"{run_dir}/metrics", METRICS_SCHEMA).collect()
    methods = [row.method for row in metric_rows]
    features = read_features(spark, run_dir)
    mode_aliases = {name: f"mode_{name}" for name in summaries.text_columns(attributes)}
    tables = [
        read_csv(
            spark, f"{run_dir}/projection", "user_id bigint, pc1 double, pc2 double"
        ),
        attributes.select("user_id", *mode_aliases).withColumnsRenamed(mode_aliases),
        *(read_labels(spark, run_dir, method) for method in methods),
    ]
    users = materialize(
        reduce(lambda acc, df: acc.join(df, "user_id", "left"), tables, features)
    )
    labels = array(
        [
            struct(lit(method), col(f"cluster_{method}").alias("cluster"))
            for method in methods
        ]
    )
    labelled = users.select(
        "*", inline(labels.cast("array<struct<method string, cluster int>>"))
    )
    if unlabelled := labelled.where("cluster IS NULL").first():
        raise ValueError(
            f"User {unlabelled.user_id} in {run_dir} does not have exactly one label."
        )

    group_columns = ["method", "cluster"]
    reports = {
        "text_profiles": summaries.text_profiles(labelled, group_columns),
        "numeric_profiles": summaries.segment_means(
            labelled.select(*group_columns, *features.columns), *group_columns
        ),
        "scatter": aggregate_scatter_markers(labelled, group_columns),
    }
    write_tasks = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in reports.items()
    )
    modes = run_concurrently(spark, *write_tasks)[0]

    join_key = struct(*group_columns).alias("segment")
    metrics = create_local_df(spark, metric_rows, METRICS_SCHEMA)
    assignments = labelled.select(
        join_key, "method", "user_id", "cluster", "pc1", "pc2"
    )
    profiles = modes.select(join_key, *modes.drop(*group_columns).columns)
    enriched = skew_aware_join(
        assignments, "segment", profiles, "inner", spread_by="user_id"
    )
    return enriched.join(broadcast(metrics), "method").select(
        "method",
        "user_id",
        "cluster",
        *metrics.columns[1:],
        "pc1",
        "pc2",
        *profiles.columns[1:],
    )
