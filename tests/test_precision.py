"""Tests that clustering jobs stay within bounds when users far outnumber leaves and anchors."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from perkwise.clustering.precision import PrecisionConfig
from perkwise.clustering.storage import Model
from perkwise.jobs import discover_jobs
from perkwise.plans import cluster_views, clusters
from perkwise.sources import schemas
from tests.support import brute_force
from tests.support.expected import ExpectedResults, index_by_user


@pytest.fixture(scope="module")
def many_users(large_sample_tables, tmp_path_factory):
    """Copy the largest sample tables, keeping sessions for about a third of the users."""
    tables_dir = tmp_path_factory.mktemp("many")
    for name in schemas.TABLES:
        table = pq.read_table(f"{large_sample_tables}/{name}.parquet")
        if name == "sessions":
            table = table.filter(table["user_id"].fill_null(0).to_numpy() % 20 < 7)
        pq.write_table(table, tables_dir / f"{name}.parquet")
    assert ExpectedResults(tables_dir).table("active_users").num_rows > 3_000
    return str(tables_dir)


@pytest.mark.parametrize("leaves", [20, 1_000])
def test_dendrogram_and_leaves_cover_all_users(spark, sample_tables, tmp_path, leaves):
    merges = cluster_views.ward_dendrogram(
        spark, sample_tables, tmp_path, leaves
    ).toPandas()
    vectors = ExpectedResults(sample_tables).users("standardized_features")
    assignments = index_by_user(pq.read_table(tmp_path / "user_leaves").to_pandas())
    saved_leaves = pq.read_table(tmp_path / "leaves").to_pandas().sort_values("leaf")
    assert assignments.index.equals(vectors.index)
    assert len(merges) + 1 == len(saved_leaves) == min(leaves, len(vectors))
    assert list(saved_leaves.n_users) == list(np.bincount(assignments.leaf))
    within_leaf_sse = brute_force.sum_of_squares(
        vectors.to_numpy(), assignments.leaf.to_numpy()
    )
    assert saved_leaves.sum_of_squares.sum() == pytest.approx(within_leaf_sse, abs=1e-6)
    assert within_leaf_sse + np.sum(merges.height**2) / 2 == pytest.approx(
        np.sum(vectors.to_numpy() ** 2)
    )


@pytest.mark.parametrize("job", [clusters.kmeans_clusters, clusters.gmm_clusters])
def test_fit_reports_non_convergence(spark, sample_tables, tmp_path, caplog, job):
    for max_iterations, should_converge in {300: True, 1: False}.items():
        with caplog.at_level(logging.WARNING):
            job(
                spark,
                sample_tables,
                tmp_path,
                precision=PrecisionConfig(max_iterations=max_iterations),
            )
        model = Model.load(spark, str(tmp_path / "model")).steps[-1]
        assert (
            model.converged == should_converge
            and 1 <= model.iterations <= max_iterations
        )
        assert ("did not converge" in caplog.text) != should_converge
