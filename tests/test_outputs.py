"""Tests for the artifacts that jobs write in addition to their returned results."""

import logging

import pandas as pd
import pytest
from pandas.testing import assert_frame_equal

from perkwise import Cohort
from perkwise.__main__ import main
from perkwise.clustering.storage import Model
from perkwise.features import summary, travel
from perkwise.plans import (
    cluster_views,
    clusters,
    comparison,
    exploration,
    perks,
    quality,
    review,
    segments,
    user_features,
)
from tests.support import brute_force, laws
from tests.support.expected import ExpectedResults, assert_same_rows, index_by_user


def read_csv(directory):
    parts = [pd.read_csv(path) for path in sorted(directory.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def assert_same_users(left, right):
    assert_frame_equal(
        index_by_user(left), index_by_user(right), check_dtype=False, atol=1e-9
    )


@pytest.fixture(scope="module")
def expected(sample_tables):
    return ExpectedResults(sample_tables)


@pytest.fixture(scope="module")
def full_run(spark, sample_tables, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("comparison")
    return (
        run_dir,
        comparison.compare_clustering_methods(spark, sample_tables, run_dir).toPandas(),
    )


def test_exploration_writes_all_reports(spark, sample_tables, expected, tmp_path):
    exploration.exploration_report(spark, sample_tables, tmp_path)
    assert len(exploration.REPORTS) == 18
    for name in (report.__name__ for report in exploration.REPORTS):
        saved_report = expected.query(f"FROM '{tmp_path / name}/*.parquet'")
        assert_same_rows(saved_report, expected.table(name))


def test_audit_writes_ids_that_fail_checks(spark, sample_tables, expected, tmp_path):
    quality.source_integrity_audit(spark, sample_tables, tmp_path)
    violations_df = spark.read.parquet(str(tmp_path / "offenders")).where(
        "check_name = 'several_flights'"
    )
    expected_sql = (
        "SELECT trip_id AS offender FROM flights GROUP BY trip_id HAVING count(*) > 1"
    )
    assert_same_rows(
        violations_df.select("offender").toArrow(), expected.query(expected_sql)
    )


def test_export_writes_raw_and_standardized_features(spark, sample_tables, tmp_path):
    result = user_features.export_user_features(
        spark, sample_tables, tmp_path
    ).toPandas()
    assert_same_users(read_csv(tmp_path / "features"), result)
    scaled = index_by_user(read_csv(tmp_path / "standardized")).to_numpy()
    assert scaled == pytest.approx(
        brute_force.standardize(index_by_user(result).to_numpy(float))
    )


def test_comparison_artifacts_match_returned_result(
    spark, sample_tables, expected, full_run
):
    run_dir, result = full_run
    features_df = travel.model_features(Cohort.of(spark, sample_tables))
    assert_same_users(read_csv(run_dir / "features"), features_df.toPandas())
    standardized = expected.table("standardized_features").to_pandas()
    assert_same_users(read_csv(run_dir / "standardized"), standardized)
    laws.pca_projection(read_csv(run_dir / "projection"), expected)

    metrics = read_csv(run_dir / "metrics").set_index("method")
    for method, rows in result.groupby("method"):
        labels = rows[["user_id", "cluster"]]
        saved_labels = read_csv(run_dir / f"labels_{method}")
        assert_same_users(
            saved_labels, labels.rename(columns={"cluster": f"cluster_{method}"})
        )
        scores = list(rows[metrics.columns].iloc[0])
        assert list(metrics.loc[method]) == pytest.approx(scores, nan_ok=True)
        if method != "dbscan":
            model = Model.load(spark, str(run_dir / "models" / method))
            assert_same_users(
                model.transform(features_df).select(*labels.columns).toPandas(), labels
            )


def test_method_subset_matches_full_run_and_warns_on_unknown_methods(
    spark, sample_tables, full_run, caplog
):
    with caplog.at_level(logging.WARNING):
        subset_df = comparison.compare_clustering_methods(
            spark, sample_tables, methods=["tea", "gmm"]
        )
    assert "'tea'" in caplog.text
    assert_same_users(subset_df.toPandas(), full_run[1].query("method == 'gmm'"))


def test_clustering_agreement_matches_adjusted_rand_index(
    spark, sample_tables, expected, full_run
):
    labels = full_run[1].pivot(index="user_id", columns="method", values="cluster")
    labels["persona"] = expected.users("persona_perks").priority
    actual = comparison.clustering_agreement(spark, sample_tables).collect()
    assert len(actual) == 6
    for left_method, right_method, ari in actual:
        label_pair = labels[[left_method, right_method]].to_numpy().T
        assert ari == pytest.approx(brute_force.adjusted_rand_index(*label_pair))


def test_categorical_profiles_report_most_frequent_values(
    spark, sample_tables, expected, full_run
):
    labels = index_by_user(full_run[1].query("method == 'kmeans'")).cluster
    attributes = expected.users("user_text_attributes")
    for row in cluster_views.cluster_profile_categorical(
        spark, sample_tables
    ).collect():
        values = attributes[row.attribute][labels == row.cluster]
        assert (row.top_value, row.top_count) == (
            laws.mode(values),
            values.value_counts().max(),
        )


def test_review_does_not_modify_saved_run(spark, sample_tables, expected, tmp_path):
    run_dir = tmp_path / "run"
    saved_df = comparison.compare_clustering_methods(
        spark, sample_tables, run_dir, ["agg", "dbscan"]
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in run_dir.rglob("*")}
    result_df = review.saved_run_review(
        spark, sample_tables, tmp_path / "review", run_dir
    )
    assert_same_rows(result_df.select(saved_df.columns).toArrow(), saved_df.toArrow())
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in run_dir.rglob("*")
    }

    labelled_users = saved_df.toPandas().join(
        expected.users("user_model_features"), on="user_id"
    )
    means = labelled_users.groupby(["method", "cluster"])[
        list(travel.MODEL_FEATURES)
    ].mean()
    saved_profiles = pd.read_parquet(tmp_path / "review" / "numeric_profiles")
    saved_profiles = saved_profiles.sort_values(["method", "cluster"])[means.columns]
    assert saved_profiles.to_numpy() == pytest.approx(means.to_numpy())
    assert pd.read_parquet(tmp_path / "review" / "scatter").n_users.sum() == len(
        labelled_users
    )


def test_persona_history_writes_transition_counts(spark, sample_tables, tmp_path):
    history_df = perks.persona_history(spark, sample_tables, tmp_path)
    counts_df = history_df.groupBy("month_start", "previous_persona", "persona").count()
    transitions_df = spark.read.parquet(str(tmp_path / "moves"))
    assert_same_rows(
        transitions_df.toArrow(),
        counts_df.withColumnRenamed("count", "n_users").toArrow(),
    )


def test_profile_saved_run_joins_by_key_and_requires_one_label_per_user(
    spark, full_run
):
    run_dir, result = full_run
    profiles_df = clusters.profile_saved_run(spark, run_dir, "agg")
    cluster_sizes = dict(profiles_df.select("cluster", "n_users").collect())
    assert (
        cluster_sizes
        == result.query("method == 'agg'").cluster.value_counts().to_dict()
    )

    labels = read_csv(run_dir / "labels_agg")
    for method, invalid_labels in {
        "short": labels[1:],
        "twice": pd.concat([labels, labels[:1]]),
    }.items():
        invalid_labels.columns = ["user_id", f"cluster_{method}"]
        invalid_labels.to_csv(run_dir / f"labels_{method}", index=False)
        with pytest.raises(ValueError, match="1 users .* exactly one label"):
            clusters.profile_saved_run(spark, run_dir, method)


def test_cluster_report_is_exported_with_scores(spark, sample_tables, tmp_path):
    segments.cluster_report(spark, sample_tables, tmp_path, cluster_counts=[11])
    report = segments.cluster_report(spark, sample_tables, tmp_path).toPandas()
    assert_same_users(read_csv(tmp_path / "report"), report)
    scores = read_csv(tmp_path / "scores").set_index("k")
    assert (
        list(scores.index) == list(range(2, 11))
        and scores.inertia.is_monotonic_decreasing
    )
    assert scores.silhouette.idxmax() == report.best_k[0]
    explained_variance = read_csv(tmp_path / "components").cumulative_ratio
    assert explained_variance.iloc[-2] < 0.95 <= explained_variance.iloc[-1]


def test_best_k_segments_writes_cluster_profiles(
    spark, sample_tables, expected, tmp_path
):
    result = index_by_user(
        segments.best_k_segments(spark, sample_tables, tmp_path).toPandas()
    )
    by_cluster = expected.users("user_summary_features").groupby(result.cluster)
    profiles = read_csv(tmp_path / "profiles").sort_values("cluster")
    assert list(profiles.n_users) == list(by_cluster.size())
    assert profiles.iloc[:, 2:].to_numpy() == pytest.approx(
        by_cluster.mean().to_numpy()
    )


def test_cli_runs_job_and_saved_model_reproduces_labels(spark, sample_tables, tmp_path):
    options = [
        "--output-dir",
        tmp_path,
        "--result",
        tmp_path / "rows",
        "--n-clusters",
        3,
    ]
    options += ["--leaves", 64]
    main(["plane_kmeans_clusters", sample_tables, *map(str, options)])
    result = spark.read.parquet(str(tmp_path / "rows")).toPandas()
    assert set(result.cluster) == {0, 1, 2}
    features_df = summary.summary_features(Cohort.of(spark, sample_tables))
    predictions_df = Model.load(spark, str(tmp_path / "model")).transform(features_df)
    assert_same_users(predictions_df.select(*result.columns).toPandas(), result)
