"""Test clustering algorithms and metrics against brute-force references on synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import TaskContext

from perkwise.clustering import boxes, neighbours, points, scores
from perkwise.clustering.dbscan import dbscan
from perkwise.clustering.evaluation import (
    ClusteringScores,
    pairwise_adjusted_rand_index,
    evaluate,
)
from perkwise.clustering.kmeans import fit_kmeans, run_lloyd
from perkwise.clustering.microclusters import MicroClusters
from perkwise.clustering.mixture import fit_mixture
from perkwise.clustering.nearby import neighbour_distances
from perkwise.clustering.pca import Projection
from perkwise.clustering.points import Points
from perkwise.clustering.precision import DEFAULT_PRECISION
from perkwise.clustering.scaling import FeatureSpace, Moments, Scaler
from perkwise.clustering.search import ClusterCountSearch, select_best_candidate
from perkwise.clustering.storage import Model
from perkwise.clustering.ward import fit_ward
from perkwise.operators import components, skew, tiles
from perkwise.workspace import materialize
from tests.support import brute_force
from tests.support.expected import index_by_user


def names(vectors):
    return [f"x{axis}" for axis in range(vectors.shape[1])]


def make_users_df(spark, vectors, partitions=4, **labels):
    columns = {
        "user_id": np.arange(len(vectors)) - 5,
        **dict(zip(names(vectors), vectors.T)),
    }
    return materialize(
        spark.createDataFrame(pa.table(columns | labels)).repartition(partitions)
    )


def make_blobs(sizes, n_features, spread=6.0, seed=0):
    """Return shuffled points from Gaussian blobs with random centres, and their labels."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    centres = rng.normal(0, spread, (len(sizes), n_features))
    return centres[labels] + rng.normal(size=(len(labels), n_features)), labels


def collect_by_user(df):
    return index_by_user(df.toArrow().to_pandas())


def assert_same_partition(labels_a, labels_b):
    assert len(set(zip(labels_a, labels_b))) == len(set(labels_a)) == len(set(labels_b))


def test_scaler_handles_large_offsets_constant_features_and_tree_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(points, "MAX_COLLECTED_RESULTS", 2)
    rng = np.random.default_rng(0)
    nearly_constant = np.where(rng.random(500) < 0.5, 0.1 + 0.2, 0.3)
    vectors = np.column_stack(
        [1e9 + rng.integers(9, size=500), rng.random(500), nearly_constant]
    )
    users = make_users_df(spark, vectors, partitions=7)
    for scaler in (Scaler.fit(Moments.of(Points.of(users))), Scaler.of(users)):
        scaled = collect_by_user(scaler.transform(users))
        assert_allclose(
            scaled[["x0", "x1"]], brute_force.standardize(vectors[:, :2]), atol=1e-6
        )
        assert (scaled.x2 == 0).all()


def test_sum_is_correct_after_task_retries_and_cache_eviction(spark):
    def count_on_second_attempt(block):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")
        return len(block.vectors)

    with Points.of(make_users_df(spark, np.ones((100, 2)))).cached() as cached:
        assert cached.sum(count_on_second_attempt) == 100
        cached.frame.unpersist(blocking=True)
        assert cached.sum(lambda block: len(block.vectors)) == 100


def test_pca_drops_zero_variance_components(spark):
    vectors = np.outer(np.arange(10.0), [3, -4, 0])
    projection = Projection.fit(
        Moments.of(Points.of(make_users_df(spark, vectors))), standardize=False
    )
    assert_allclose(projection.explaining(1.0).axes, [[-0.6, 0.8, 0]], atol=1e-12)
    constant_projection = Projection.fit(
        Moments.of(Points.of(make_users_df(spark, np.ones((5, 2)))))
    )
    assert constant_projection.explaining(0.95).output_columns == []


def test_micro_clusters_cover_all_points_and_isolate_outlier(spark):
    vectors = np.vstack([make_blobs([5000], 6)[0], np.full(6, 300.0)])
    summary = MicroClusters.of(Points.of(make_users_df(spark, vectors)))
    assert len(summary) == DEFAULT_PRECISION.leaves and summary.sizes.sum() == len(
        vectors
    )
    assert_allclose(summary.sizes @ summary.means, vectors.sum(axis=0))
    assert summary.sizes[summary.means[:, 0].argmax()] == 1


def test_kmeans_is_partition_invariant_and_near_best_of_ten_restarts(spark):
    vectors, _ = make_blobs([1500, 900, 500, 300, 100, 40], 8, spread=1.5)
    vectors[0] = 150
    predictions = []
    for partitions in (1, 6):
        users = make_users_df(spark, vectors, partitions)
        predictions.append(
            collect_by_user(
                fit_kmeans(Points.of(users), 4).transform(users)
            ).cluster.to_numpy()
        )
    assert_array_equal(*predictions)
    best_inertia = min(brute_force.kmeans_inertias(vectors, 4))
    assert brute_force.sum_of_squares(vectors, predictions[0]) <= 1.02 * best_inertia


def test_kmeans_finds_rare_vector_among_duplicates(spark):
    vectors = np.vstack([np.zeros((4000, 2)), np.full((4000, 2), 50.0), [[0.01, 0]]])
    with FeatureSpace.of(make_users_df(spark, vectors)) as space:
        assert list(fit_kmeans(space.scaled, 4).sizes) == [4000, 4000, 1]
        assert [model.k for model in ClusterCountSearch().sweep(space.scaled)] == [2]


def test_identical_vectors_yield_one_cluster_and_no_silhouette(spark):
    duplicates = Points.of(make_users_df(spark, np.ones((9, 3))))
    [(model, silhouette)] = ClusterCountSearch().rate(
        duplicates, [fit_kmeans(duplicates, 4)]
    )
    assert (model.k, silhouette) == (1, None)
    assert (
        select_best_candidate(
            ClusterCountSearch().rate(
                duplicates, ClusterCountSearch().sweep(duplicates)
            )
        )
        is None
    )


def test_search_finds_true_cluster_count(spark):
    with FeatureSpace.of(
        make_users_df(spark, make_blobs([400] * 5, 6, spread=10)[0])
    ) as space:
        assert (
            select_best_candidate(
                ClusterCountSearch().rate(
                    space.raw, ClusterCountSearch().sweep(space.raw)
                )
            ).model.k
            == 5
        )


def test_lloyd_keeps_or_reseeds_empty_clusters_and_breaks_ties_by_lowest_index(spark):
    vectors = np.array([[0.0], [1.0], [2.0], [9.0]])
    dataset = Points.of(make_users_df(spark, vectors))
    initial_centroids = np.array([[3.0], [3.0], [100.0]])
    [model] = run_lloyd(dataset, [initial_centroids])
    assert list(model.sizes) == [4, 0, 0]
    assert_array_equal(model.means, initial_centroids)
    assert run_lloyd(dataset, [initial_centroids], spare_centres=vectors)[0].sizes.all()


def test_gmm_recovers_distribution_with_constant_and_collinear_features(spark):
    vectors, labels = make_blobs([2000, 1000, 500], 3)
    vectors = np.column_stack([vectors, vectors[:, 0] * 2, np.ones(len(vectors))])
    train = make_users_df(spark, vectors[:3000])
    held_out = make_users_df(spark, vectors[3000:])
    model = fit_mixture(Points.of(train), fit_kmeans(Points.of(train), 3))
    result = collect_by_user(model.transform(held_out))
    assert_allclose(model.weights, [4 / 7, 2 / 7, 1 / 7], atol=0.02)
    assert np.mean(result.cluster == labels[3000:]) > 0.9
    blobs = [vectors[:3000][labels[:3000] == label] for label in range(3)]
    weighted_log_densities = [
        brute_force.gaussian_log_density(vectors[3000:], blob)
        + np.log(len(blob) / 3000)
        for blob in blobs
    ]
    assert result.log_density.mean() == pytest.approx(
        np.logaddexp.reduce(weighted_log_densities).mean(), abs=0.02
    )


def test_ward_is_exact_for_few_distinct_vectors(spark):
    vectors, _ = make_blobs([120, 60, 30], 4, spread=1.0)
    vectors = np.vstack([vectors, vectors[:40]])
    users = make_users_df(spark, vectors)
    model = fit_ward(names(vectors), MicroClusters.of(Points.of(users)), 5)
    assert_same_partition(
        collect_by_user(model.transform(users)).cluster, brute_force.ward(vectors, 5)
    )


def test_ward_on_micro_clusters_is_close_to_exact(spark):
    vectors, _ = make_blobs([600, 400, 200, 100, 50], 10, spread=1.0)
    users = make_users_df(spark, vectors)
    model = fit_ward(names(vectors), MicroClusters.of(Points.of(users), leaves=128), 4)
    labels = collect_by_user(model.transform(users)).cluster.to_numpy()
    exact = brute_force.sum_of_squares(vectors, brute_force.ward(vectors, 4))
    assert brute_force.sum_of_squares(vectors, labels) <= 1.1 * exact


def test_model_save_load_round_trip_preserves_predictions(spark, tmp_path):
    vectors, _ = make_blobs([60, 40], 3)
    users = make_users_df(spark, vectors)
    with FeatureSpace.of(users) as space:
        kmeans = fit_kmeans(space.scaled, 2)
        final_stages = [
            kmeans,
            fit_mixture(space.scaled, kmeans),
            fit_ward(names(vectors), MicroClusters.of(space.scaled), 2),
            Projection.fit(space.moments).of_scaled_features(),
        ]
    for stage in final_stages:
        model = Model(space.scaler, stage)
        model.save(spark, str(tmp_path / "model"))
        loaded = Model.load(spark, str(tmp_path / "model"))
        assert collect_by_user(loaded.transform(users)).equals(
            collect_by_user(model.transform(users))
        )


def dense_shapes():
    """Generate blobs, a long thin chain, noise, and one point repeated in a third of the rows."""
    rng = np.random.default_rng(1)
    chain = np.outer(np.arange(400) * 0.11, [1, 0.2, 0]) + [-20, 9, 0]
    blobs = make_blobs([500, 300, 100], 3, spread=3)[0]
    noise = rng.normal(0, 9, (99, 3))
    return rng.permutation(np.vstack([blobs, chain, [blobs[0]] * 700, noise]))


def counts_and_flags():
    rng = np.random.default_rng(2)
    discrete_features = rng.integers(0, [2, 2, 5, 3], (1500, 4)) * [2.1, 2.0, 0.5, 0.7]
    return np.column_stack(
        [discrete_features, rng.normal(0, 0.4, (1500, 3)).round(1) * 0.99]
    )


@pytest.mark.parametrize("make", [dense_shapes, counts_and_flags])
def test_dbscan_is_exact_across_boxes_and_tiles(shuffling_spark, monkeypatch, make):
    monkeypatch.setattr(boxes, "BOX_ROWS", 100)
    monkeypatch.setattr(boxes, "BLOCK_ROWS", 50)
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    vectors = make()
    result = collect_by_user(
        dbscan(make_users_df(shuffling_spark, vectors), names(vectors))
    )
    labels, is_core = brute_force.dbscan(vectors, 0.5, 5)
    assert labels.max() > 2 and labels.min() == -1 and (labels[~is_core] >= 0).any()
    assert_array_equal(result.is_core, is_core)
    assert_array_equal(result.cluster, labels)


@pytest.fixture
def small_boxes(monkeypatch):
    """Force multi-level partitioning with boxes of about 64 rows and few splits per level."""
    overrides = {
        "BOX_ROWS": 64,
        "SAMPLED_ROWS_PER_BOX": 32,
        "SAMPLED_ROWS_PER_LEVEL": 128,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(boxes, name, value)


def test_dbscan_is_exact_with_multi_level_partitioning(spark, small_boxes, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", 100)
    vectors = dense_shapes()
    result = collect_by_user(dbscan(make_users_df(spark, vectors), names(vectors)))
    assert_array_equal(result.T, brute_force.dbscan(vectors, 0.5, 5))


def test_neighbour_distances_are_exact_across_boxes(spark, small_boxes, monkeypatch):
    monkeypatch.setattr(boxes, "BLOCK_ROWS", 40)
    vectors = np.vstack([dense_shapes(), [[900.0, 0, 0]]])
    result = collect_by_user(
        neighbour_distances(make_users_df(spark, vectors), names(vectors), 7)
    )
    assert_allclose(
        result.k_distance, np.sort(brute_force.distances(vectors, vectors))[:, 6]
    )
    assert_allclose(
        result.core_share, result.k_distance.rank(method="max") / len(vectors)
    )


def test_neighbour_distances_are_null_with_fewer_than_k_users(spark):
    result = collect_by_user(
        neighbour_distances(make_users_df(spark, np.eye(4)), names(np.eye(4)), 5)
    )
    assert len(result) == 4 and result.isna().all(axis=None)


def test_dense_cluster_avoids_all_pairs_comparison():
    vectors = np.random.default_rng(0).normal(0, 0.01, (5000, 4))
    rows = pa.table(
        {"vector": list(vectors), "block": [0] * 5000, "is_host": [True] * 5000}
    )
    component_ids, pair_count = np.arange(5000), 0
    for left, right in neighbours.Tile(rows, 0.5, across_blocks=False).close_pairs(
        component_ids.copy
    ):
        components.union_pairs(component_ids, left, right)
        pair_count += len(left)
    assert not component_ids.any() and pair_count < 20 * len(vectors)


def test_dbscan_border_point_takes_lowest_label_without_merging_clusters(spark):
    vectors = np.array([[4.0], [3.0], [5.0], [5.0], [2.0], [1.0], [1.0], [9.0]])
    result = collect_by_user(
        dbscan(make_users_df(spark, vectors), ["x0"], radius=1.0, min_neighbours=4)
    )
    assert list(result.cluster) == [0, 0, 0, 0, 1, 1, 1, -1]
    assert list(np.flatnonzero(result.is_core)) == [0, 4]


def test_dbscan_radius_tolerates_only_floating_point_error(spark):
    vectors = np.array([[0.6], [1.1], [5.0], [5.5 + 1e-11]])
    assert vectors[1] - vectors[0] > 0.5
    result = collect_by_user(
        dbscan(make_users_df(spark, vectors), ["x0"], radius=0.5, min_neighbours=2)
    )
    assert list(result.cluster) == [0, 0, -1, -1]


def make_edge_case_clusters():
    """Generate overlapping blobs, duplicates within and across clusters, and a singleton."""
    vectors, labels = make_blobs([150, 90, 20], 5, spread=1.0)
    vectors = np.vstack([vectors, vectors[:30], np.full((5, 5), 7.3), np.zeros(5)])
    return vectors, np.concatenate([labels, labels[:30][::-1], [3, 3, 3, 4, 4, -1]])


def test_linear_time_scores_are_exact(spark):
    vectors, labels = make_edge_case_clusters()
    labelled = Points.of(make_users_df(spark, vectors, group=labels), labels=["group"])
    silhouettes = brute_force.silhouettes(vectors, labels, power=2)[2]
    expected = [silhouettes[labels == label].mean() for label in np.unique(labels)]
    assert_allclose(scores.squared_silhouettes(labelled)[0].values, expected, atol=1e-9)
    davies_bouldin = scores.overlaps(labelled)[0].davies_bouldin
    assert davies_bouldin == pytest.approx(brute_force.davies_bouldin(vectors, labels))


def test_mean_distances_does_not_materialize_full_distance_matrix():
    vectors, labels = make_blobs([10] * 1_000, 3, spread=100)
    singletons = (
        labels,
        np.zeros_like(labels),
        np.ones(len(labels)),
        vectors,
        np.zeros(len(labels)),
    )
    clusters = scores.Subclusters(*singletons).merged()
    tracemalloc.start()
    try:
        intra_dists, inter_dists = scores.mean_distances(
            scores.ClusterMembers(vectors, labels, None), clusters
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(labels) * len(clusters.labels)
    for user in range(0, len(labels), 99):
        totals = np.bincount(labels, ((vectors - vectors[user]) ** 2).sum(axis=1))
        assert intra_dists[user] == pytest.approx(totals[labels[user]] / 9)
        assert inter_dists[user] == pytest.approx(
            np.delete(totals, labels[user]).min() / 10
        )


def test_davies_bouldin_is_zero_for_coincident_centroids(spark):
    vectors = np.array([[0.1], [0.2], [-0.3], [-7.0], [7.0]])
    labelled = Points.of(
        make_users_df(spark, vectors, group=[4, 4, 4, 9, 9]), labels=["group"]
    )
    [overlaps] = scores.overlaps(labelled)
    assert (overlaps.davies_bouldin, list(overlaps.rivals)) == (0, [9, 4])


@pytest.mark.parametrize("width", [1, 3, 8, 29])
def test_silhouette_estimates_are_accurate_for_heavy_tails_and_tiny_clusters(
    spark, width
):
    vectors, blob_labels = make_blobs([1500, 800, 300, 6], width, spread=1.5)
    vectors[:, 0] *= np.random.default_rng(0).lognormal(size=len(vectors))
    vectors[0] = 500
    clusterings = {"cloud": blob_labels, "side": (vectors[:, 0] > 0) * 1}
    labelled = Points.of(
        make_users_df(spark, vectors, **clusterings), labels=list(clusterings)
    )
    estimates = scores.silhouettes(labelled, DEFAULT_PRECISION.silhouette_tolerance)
    for labels, estimate in zip(clusterings.values(), estimates, strict=True):
        exact = brute_force.silhouettes(vectors, labels)[2]
        assert estimate.overall == pytest.approx(exact.mean(), abs=0.01)
        per_cluster = [exact[labels == label].mean() for label in estimate.labels]
        assert_allclose(estimate.values, per_cluster, atol=0.02)


def test_tiled_scoring_matches_direct_scoring(spark, monkeypatch):
    vectors, labels = make_edge_case_clusters()
    clusterings = {
        "mixed": labels,
        "alone": np.arange(len(labels)),
        "one": (labels > 0) * -1,
    }
    users = make_users_df(spark, vectors, **clusterings)
    monkeypatch.setattr(scores, "FIRST_ANCHORS", 32)
    direct = evaluate(users, names(vectors), list(clusterings), tolerance=1.0)
    assert (direct["alone"], direct["one"]) == (
        ClusteringScores(len(labels)),
        ClusteringScores(1),
    )

    monkeypatch.setattr(scores, "MAX_CLUSTERS", 2)
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", 40)
    tiled = evaluate(users, names(vectors), list(clusterings), tolerance=1.0)
    for name in clusterings:
        assert tiled[name] == pytest.approx(direct[name])


def test_adjusted_rand_index_matches_brute_force(spark):
    vectors, labels = make_edge_case_clusters()
    clusterings = {"a": labels, "renamed": 9 - labels, "side": (vectors[:, 0] > 0) * 1}
    clusterings |= {"whole": labels * 0, "alone": np.arange(len(labels))}
    result = pairwise_adjusted_rand_index(
        make_users_df(spark, vectors, **clusterings), list(clusterings)
    ).collect()
    assert len(result) == 10
    for first, second, ari in result:
        expected = brute_force.adjusted_rand_index(
            clusterings[first], clusterings[second]
        )
        assert ari == pytest.approx(expected, abs=1e-12)
