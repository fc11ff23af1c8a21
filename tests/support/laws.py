"""Result checks for jobs that cannot be expressed in SQL, each named after its job.

Each takes the result as a pandas DataFrame and the `ExpectedResults` for the same tables.
"""

from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from perkwise.clustering.precision import DEFAULT_PRECISION
from perkwise.definitions import statement
from perkwise.features.travel import NO_TRIP_RECENCY, RECENCY
from tests.support import brute_force
from tests.support.expected import index_by_user


def approx_describe_numeric(result, expected):
    result = result.set_index("column_name").sort_index()
    exact = (
        expected.table("describe_numeric")
        .to_pandas()
        .set_index("column_name")
        .sort_index()
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    _assert_close(
        result.drop(columns=list(quartiles)), exact.drop(columns=list(quartiles))
    )
    base = expected.table("base_sessions").to_pandas()
    for column, stats in result.iterrows():
        for name, level in quartiles.items():
            _assert_near_quantile(stats[name], base[column].dropna(), level)


def approx_value_flags(result, expected):
    result = index_by_user(result)
    exact = expected.users("user_value_flags")
    for metric, quantile, level, flag in [
        ("total_revenue_usd", "revenue_p90", 0.9, "high_value_flag"),
        ("sessions_count", "sessions_p75", 0.75, "frequent_flag"),
    ]:
        _assert_close(result[metric], exact[metric])
        _assert_near_quantile(
            _get_unique_value(result[quantile]), result[metric], level
        )
        assert_array_equal(result[flag], result[metric] > result[quantile])


def approx_monthly_users(result, expected):
    exact = expected.query(
        """SELECT coalesce(month, 'all') AS month_label, count(*), count(DISTINCT user_id),
                  count(DISTINCT session_id), count(DISTINCT trip_id)
           FROM (SELECT *, strftime(session_start, '%Y-%m') AS month FROM sessions)
           WHERE month IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1"""
    ).to_pandas()
    result = result.sort_values("month_label")
    assert_array_equal(result.iloc[:, :2], exact.iloc[:, :2])
    assert_allclose(result.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.05)


def pca_projection(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    _assert_pca_projection(result, vectors)


def pca_variance(result, expected):
    raw = expected.users("user_summary_features").to_numpy(float)
    assert len(result) == 2 * raw.shape[1]
    for scaling, vectors in {
        "raw": raw,
        "standardized": brute_force.standardize(raw),
    }.items():
        rows = result[result.scaling == scaling].sort_values("component")
        ratios = brute_force.principal_axes(vectors)[1]
        _assert_close(rows.variance_ratio, ratios)
        _assert_close(rows.cumulative_ratio, ratios.cumsum())
        assert _get_unique_value(rows.components_needed) == len(
            brute_force.principal_axes(vectors, 0.95)[0]
        )


def pca_loadings(result, expected):
    users = expected.users("user_summary_features")
    axes, _ = brute_force.principal_axes(
        brute_force.standardize(users.to_numpy(float)), 0.95
    )
    loadings = result.pivot(index="component", columns="feature", values="loading")
    _assert_close(loadings[users.columns], axes)


def pca_reduced_features(result, expected):
    wide = result.pivot(
        index="user_id", columns="component", values="score"
    ).reset_index()
    scores, raw = _align_with_expected(wide, expected, "user_summary_features")
    _assert_close(scores, _project_onto_components(raw, 0.9))


def kmeans_clusters(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    _assert_near_best_inertia(vectors, result.cluster)
    centroids = brute_force.cluster_means(vectors, result.cluster.to_numpy())
    _assert_close(
        result.distance, np.linalg.norm(vectors - centroids[result.cluster], axis=1)
    )


def gmm_clusters(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    _assert_stable_mixture(vectors, result.cluster.to_numpy())
    assert result.probability.between(0.25, 1).all()
    assert np.isfinite(result.log_density).all()
    assert (
        result.log_density.mean()
        > brute_force.gaussian_log_density(vectors, vectors).mean()
    )


def ward_clusters(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    _assert_near_ward(vectors, result.cluster.to_numpy())


def dbscan_clusters(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    labels, is_core = brute_force.dbscan(vectors, 0.5, 5)
    assert_array_equal(result.cluster, labels)
    assert_array_equal(result.is_core, is_core)


def dbscan_radius_curve(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    k_distances = np.sort(brute_force.distances(vectors, vectors))[:, 4]
    assert_allclose(result.k_distance, k_distances, atol=1e-6)
    _assert_close(result.core_share, result.k_distance.rank(method="max") / len(result))


def compare_clustering_methods(result, expected, features="user_model_features"):
    assert set(result.method) == {"kmeans", "gmm", "agg", "dbscan"}
    labels = {}
    for method, rows in result.groupby("method"):
        rows, raw = _align_with_expected(rows, expected, features)
        vectors, labels[method] = brute_force.standardize(raw), rows.cluster.to_numpy()
        assert _get_unique_value(rows.n_clusters) == len(set(rows.cluster) - {-1})
        if _get_unique_value(rows.n_clusters) < 2 or rows.cluster.is_unique:
            assert rows.silhouette.isna().all() and rows.davies_bouldin.isna().all()
            continue
        _assert_silhouette(rows.silhouette, vectors, labels[method])
        _assert_close(
            rows.davies_bouldin, brute_force.davies_bouldin(vectors, labels[method])
        )
    _assert_near_best_inertia(vectors, labels["kmeans"])
    _assert_stable_mixture(vectors, labels["gmm"])
    _assert_near_ward(vectors, labels["agg"])
    assert_array_equal(labels["dbscan"], brute_force.dbscan(vectors, 0.5, 5)[0])


def compare_export_clusterings(result, expected):
    compare_clustering_methods(result, expected, features="export_user_features")


def saved_run_review(result, expected):
    compare_clustering_methods(result, expected)
    for _, rows in result.groupby("method"):
        pca_projection(rows, expected)
        _assert_cluster_profiles(
            index_by_user(rows), expected.users("user_text_attributes")
        )


def persona_history(result, expected):
    assert sorted(result.itertuples(index=False, name=None)) == sorted(
        _recompute_persona_history(expected)
    )


def persona_stability(result, expected):
    histories = defaultdict(list)
    for _, user_id, _, persona, *_ in _recompute_persona_history(expected):
        histories[user_id].append(persona)
    streaks = [
        (user, x, len(list(run)))
        for user in histories
        for x, run in groupby(histories[user])
    ]
    transitions = [pair for history in histories.values() for pair in pairwise(history)]
    assert sorted(result.persona) == sorted({persona for _, persona, _ in streaks})
    for persona, *metrics in result.itertuples(index=False):
        users, _, lengths = zip(*(streak for streak in streaks if streak[1] == persona))
        retained = [
            current == persona
            for previous, current in transitions
            if previous == persona
        ]
        counts = [
            len(set(users)),
            sum(lengths),
            len(users),
            len(users) - len(set(users)),
        ]
        _assert_close(
            metrics,
            [*counts, np.mean(lengths), np.mean(retained) if retained else np.nan],
        )


def clustering_agreement(result, expected):
    ari_scores = result.set_index(
        ["first", "second"], verify_integrity=True
    ).adjusted_rand_index
    assert len(ari_scores) == 6 and ari_scores.between(-0.5, 1).all()
    vectors = expected.users("standardized_features").to_numpy()
    # Ward labels are only guaranteed to be exact when each user is its own micro-cluster.
    if len(vectors) <= DEFAULT_PRECISION.leaves:
        priorities = expected.users("persona_perks").priority.to_numpy()
        expected_ari = brute_force.adjusted_rand_index(
            priorities, brute_force.ward(vectors, 4)
        )
        _assert_close(ari_scores["persona", "agg"], expected_ari)


def cluster_scatter(result, expected):
    vectors = expected.users("standardized_features").to_numpy()
    projected = vectors @ brute_force.principal_axes(vectors)[0][:2].T
    counts = np.zeros((50, 50))
    np.add.at(counts, (result.grid_x, result.grid_y), result.n_users)
    assert_array_equal(counts, np.histogram2d(*projected.T, bins=50)[0])
    assert set(result.cluster) == {0, 1, 2, 3}
    _assert_close(result.n_users @ result[["pc1", "pc2"]], 0)


def cluster_profile_categorical(result, expected):
    assert len(result) == 4 * 5 and set(result.cluster) == {0, 1, 2, 3}
    users = expected.query(
        f"SELECT * FROM ({statement('user_profile_features')}) LEFT JOIN users USING (user_id)"
    ).to_pandas()
    assert (result.groupby("attribute").n_users.sum() == len(users)).all()
    assert (result.top_count <= result.n_users).all()
    for (attribute, value), count in result.groupby(
        ["attribute", "top_value"]
    ).top_count:
        assert 0 < count.sum() <= (users[attribute] == value).sum()


def ward_dendrogram(result, expected):
    vectors = expected.users("standardized_features").to_numpy()
    result = result.sort_values("step")
    last_merge = result.iloc[-1]
    assert list(result.groups_left) == list(range(len(result), 0, -1))
    assert last_merge.kept_users + last_merge.absorbed_users == len(vectors)
    assert (np.diff(result.height) > -1e-9).all()
    # The last three merge costs sum to the increase in inertia from four clusters to one.
    exact = brute_force.sum_of_squares(vectors, brute_force.ward(vectors, 4))
    assert_allclose(
        np.sum(vectors**2) - np.sum(result.height[-3:] ** 2) / 2, exact, rtol=0.1
    )


def saved_cluster_profiles(result, expected):
    users = expected.users("user_model_features")
    result = result.sort_values("cluster")
    raw = users.to_numpy(float)
    means = result[users.columns].to_numpy()
    assert list(result.cluster) == [0, 1, 2, 3] and result.n_users.sum() == len(users)
    _assert_close(np.average(means, axis=0, weights=result.n_users), raw.mean(axis=0))
    distances = brute_force.distances(
        brute_force.standardize(raw), brute_force.standardize(means, raw)
    )
    assert_allclose(
        np.bincount(distances.argmin(axis=1)), result.n_users, atol=0.02 * len(users)
    )


def quick_segments(result, expected):
    result, raw = _align_with_expected(result, expected, "user_summary_features")
    _assert_near_typical_inertia(raw, result.cluster, 4)
    _assert_silhouette(result.silhouette, raw, result.cluster)
    _assert_pca_projection(result, raw - raw.mean(axis=0))


def best_k_segments(result, expected, features="user_summary_features"):
    result, raw = _align_with_expected(result, expected, features)
    _assert_near_typical_inertia(raw, result.cluster, _get_unique_value(result.best_k))
    _assert_silhouette(result.silhouette, raw, result.cluster)
    _assert_pca_projection(result, brute_force.standardize(raw))


def export_best_k_profiles(result, expected):
    best_k_segments(result, expected, "export_user_summaries")
    _assert_cluster_profiles(
        index_by_user(result), expected.users("export_text_attributes")
    )


def export_cluster_report(result, expected):
    cluster_report(result, expected, "export_user_summaries")


def cluster_report(result, expected, features="user_summary_features"):
    result, raw = _align_with_expected(result, expected, features)
    _assert_close(result.iloc[:, : raw.shape[1]], raw)
    _assert_segments_in_components(result, raw)


def travel_feature_segments(result, expected):
    users = expected.users("user_travel_features").drop(
        columns=["married", "has_children"]
    )
    assert index_by_user(result).index.equals(users.index)
    _assert_segments_in_components(
        index_by_user(result), np.nan_to_num(users.to_numpy(float))
    )


def plane_kmeans_clusters(result, expected):
    result, raw = _align_with_expected(result, expected, "user_summary_features")
    _assert_pca_projection(result, brute_force.standardize(raw))
    _assert_near_typical_inertia(result[["pc1", "pc2"]].to_numpy(), result.cluster, 5)


def elbow_sweep(result, expected):
    vectors = _project_onto_components(
        expected.users("user_summary_features").to_numpy(float)
    )
    assert sorted(result.k) == list(range(2, 11))
    for row in result.itertuples():
        distances = brute_force.distances(vectors, np.stack(row.centers))
        _assert_close(row.inertia, np.sum(distances.min(axis=1) ** 2))
        _assert_near_typical_inertia(vectors, distances.argmin(axis=1), row.k)


def silhouette_sweep(result, expected):
    raw = expected.users("user_summary_features").to_numpy(float)
    assert sorted(result.k) == list(range(2, 11))
    assert list(result.silhouette[result.is_best]) == [result.silhouette.max()]
    for row in result.itertuples():
        labels = brute_force.distances(
            _project_onto_components(raw), np.stack(row.centers)
        ).argmin(axis=1)
        _assert_near_typical_inertia(_project_onto_components(raw), labels, row.k)
        _assert_silhouette([row.silhouette], brute_force.standardize(raw), labels)


def persona_silhouette(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    perks = expected.users("persona_perks")
    assert_array_equal(result.persona, perks.persona)
    exact = brute_force.silhouettes(vectors, perks.priority.to_numpy())
    _assert_close(result[["own_distance", "other_distance", "silhouette"]].T, exact)


def persona_silhouette_squared(result, expected):
    _assert_persona_scores(result, expected, power=2, per_persona=1e-9, overall=1e-9)


def approx_persona_silhouette(result, expected):
    _assert_persona_scores(result, expected, power=1, per_persona=0.03, overall=0.02)


def persona_davies_bouldin(result, expected):
    perks = expected.users("persona_perks")
    vectors = expected.users("standardized_features").to_numpy()
    personas = perks.groupby("priority").persona.first().to_numpy()
    result = result.set_index("persona").loc[personas]
    scatters, ratios = brute_force.overlap_ratios(vectors, perks.priority.to_numpy())
    assert_array_equal(result.n_users, perks.groupby("priority").size())
    assert_array_equal(result.rival_persona, personas[ratios.argmax(axis=1)])
    _assert_close(result.scatter, scatters)
    _assert_close(result.worst_ratio, ratios.max(axis=1))
    _assert_close(result.davies_bouldin, ratios.max(axis=1).mean())


def persona_cluster_overlap(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    perks = expected.users("persona_perks")
    assert_array_equal(result.persona, perks.persona)
    _assert_near_best_inertia(vectors, result.cluster)
    cell_size, persona_size, cluster_size = (
        result.groupby(keys).cluster.transform("size")
        for keys in (["persona", "cluster"], "persona", "cluster")
    )
    assert_array_equal(result.cell_users, cell_size)
    _assert_close(result.share_of_persona, cell_size / persona_size)
    _assert_close(result.share_of_cluster, cell_size / cluster_size)
    top_personas = (
        result.iloc[np.lexsort([perks.priority, -cell_size])]
        .groupby("cluster")
        .persona.first()
    )
    assert_array_equal(result.leading_persona, top_personas[result.cluster])


def persona_seeded_kmeans(result, expected):
    result, vectors = _align_with_expected(result, expected, "standardized_features")
    perks = expected.users("persona_perks")
    initial_centroids = brute_force.cluster_means(vectors, perks.priority.to_numpy())
    labels, centroids = brute_force.lloyd(vectors, initial_centroids)
    personas = perks.groupby("priority").persona.first().to_numpy()
    assert_array_equal(result.persona, perks.persona)
    assert_array_equal(result.refined_persona, personas[labels])
    _assert_close(result.distance, np.linalg.norm(vectors - centroids[labels], axis=1))


def score_inactive_users(result, expected):
    active = result[result.is_active]
    kmeans_clusters(active, expected)
    # Replicate each session eight times so that every user meets the activity threshold.
    all_users = _features_at_stored_horizon(
        expected, "SELECT sessions.* FROM sessions, range(8)"
    )
    result = index_by_user(result)
    assert result.index.equals(all_users.index)
    inactive = result[~result.is_active]
    distances = _distances_to_trained_centroids(
        all_users.loc[inactive.index], index_by_user(active).cluster, expected
    )
    assert_array_equal(inactive.cluster, distances.argmin(axis=1))
    _assert_close(inactive.distance, distances.min(axis=1))


def stream_cluster_scoring(result, expected):
    trained = result.dropna(subset="trained_cluster")
    trained, vectors = _align_with_expected(trained, expected, "standardized_features")
    _assert_near_best_inertia(vectors, trained.trained_cluster)
    features = _features_at_stored_horizon(expected, statement("merge_session_feed"))
    live = index_by_user(result.dropna(subset="live_cluster"))
    assert live.index.equals(features.index)
    assert index_by_user(result).index.equals(trained.index.union(live.index))
    distances = _distances_to_trained_centroids(
        features, trained.trained_cluster, expected
    )
    assert_array_equal(live.live_cluster, distances.argmin(axis=1))
    _assert_close(live.distance, distances.min(axis=1))


def stream_adaptive_segments(result, expected):
    result = index_by_user(result)
    stored = expected.users("user_model_features")
    features = _features_at_stored_horizon(expected, statement("merge_session_feed"))
    assert result.index.equals(features.index)
    assert_array_equal(result.trained_cluster.notna(), result.index.isin(stored.index))
    assert result.centre_shift.max() > 0
    vectors = brute_force.standardize(features.to_numpy(float), stored.to_numpy(float))
    min_inertia = brute_force.sum_of_squares(vectors, result.cluster.to_numpy())
    assert_allclose(np.sum(result.distance**2), min_inertia, rtol=0.03)


def mode(values):
    """Return the most frequent non-null value (smallest on ties), or None if there is none."""
    counts = values.value_counts()
    return min(counts.index, key=lambda value: (-counts[value], value), default=None)


def _assert_cluster_profiles(result, attributes):
    for _, members in result.groupby("cluster"):
        assert _get_unique_value(members.cluster_users) == len(members)
        for name, values in attributes.loc[members.index].items():
            assert _get_unique_value(members[f"mode_{name}"]) == mode(values)


def _get_unique_value(values):
    [value] = set(values)
    return value


def _assert_close(actual, wanted):
    assert_allclose(
        np.asarray(actual, float), np.asarray(wanted, float), rtol=1e-8, atol=1e-8
    )


def _align_with_expected(result, expected, name):
    """Return the result indexed by user and the named query's matrix, asserting users match."""
    result = index_by_user(result)
    users = expected.users(name)
    assert result.index.equals(users.index)
    return result, users.to_numpy(float)


def _project_onto_components(raw, variance_threshold=0.95):
    vectors = brute_force.standardize(raw)
    return vectors @ brute_force.principal_axes(vectors, variance_threshold)[0].T


def _assert_near_quantile(estimate, values, level):
    assert np.sum(values < estimate) <= (level + 0.005) * len(values) + 1
    assert np.sum(values <= estimate) >= (level - 0.005) * len(values) - 1


def _assert_pca_projection(result, vectors):
    _assert_close(
        result[["pc1", "pc2"]], vectors @ brute_force.principal_axes(vectors)[0][:2].T
    )


def _converged_inertia(vectors, labels, k):
    labels = np.asarray(labels)
    assert sorted(set(labels)) == list(range(k))
    nearest = brute_force.distances(
        vectors, brute_force.cluster_means(vectors, labels)
    ).argmin(1)
    assert np.mean(nearest == labels) >= 0.98
    return brute_force.sum_of_squares(vectors, labels)


def _assert_near_best_inertia(vectors, labels):
    best_inertia = min(brute_force.kmeans_inertias(vectors, 4))
    assert _converged_inertia(vectors, labels, 4) <= 1.1 * best_inertia


def _assert_near_typical_inertia(vectors, labels, k):
    median_inertia = np.median(brute_force.kmeans_inertias(vectors, k))
    assert _converged_inertia(vectors, labels, k) <= 1.25 * median_inertia


def _assert_stable_mixture(vectors, labels):
    unique_labels = np.unique(labels)
    clusters = [vectors[labels == label] for label in unique_labels]
    log_scores = [
        brute_force.gaussian_log_density(vectors, cluster) + np.log(len(cluster))
        for cluster in clusters
    ]
    assert set(unique_labels) <= {0, 1, 2, 3}
    assert np.mean(unique_labels[np.argmax(log_scores, axis=0)] == labels) >= 0.95


def _assert_near_ward(vectors, labels):
    exact = brute_force.sum_of_squares(vectors, brute_force.ward(vectors, 4))
    assert sorted(set(labels)) == [0, 1, 2, 3]
    assert brute_force.sum_of_squares(vectors, labels) <= 1.1 * exact


def _assert_silhouette(reported, vectors, labels):
    exact = brute_force.silhouettes(vectors, np.asarray(labels))[2].mean()
    assert abs(_get_unique_value(reported) - exact) <= 0.02


def _assert_segments_in_components(result, raw):
    _assert_near_typical_inertia(
        _project_onto_components(raw), result.cluster, _get_unique_value(result.best_k)
    )
    _assert_silhouette(result.silhouette, brute_force.standardize(raw), result.cluster)
    _assert_pca_projection(result, brute_force.standardize(raw))


def _assert_persona_scores(result, expected, power, per_persona, overall):
    perks = expected.users("persona_perks")
    vectors = expected.users("standardized_features").to_numpy()
    perks["score"] = brute_force.silhouettes(vectors, perks.priority.to_numpy(), power)[
        2
    ]
    result = result.sort_values("persona")
    assert_array_equal(result.n_users, perks.groupby("persona").size())
    assert_allclose(
        result.persona_score, perks.groupby("persona").score.mean(), atol=per_persona
    )
    assert_allclose(result.overall_score, perks.score.mean(), atol=overall)


def _features_at_stored_horizon(expected, sessions_sql):
    """Compute model features for `sessions_sql`, with recency as of the last stored check-out."""
    features = expected.query(f"""WITH other AS ({sessions_sql}),
            stored AS (SELECT max(check_out_time) AS horizon FROM ({statement("base_sessions")}))
            SELECT * FROM (
                WITH sessions AS (SELECT * FROM other),
                recency AS (
                    SELECT user_id, epoch_us(max(horizon)) - epoch_us(max(check_out_time)) AS gap
                    FROM ({statement("base_sessions")}), stored GROUP BY user_id
                )
                SELECT * EXCLUDE (gap)
                    REPLACE (coalesce(floor(gap / 86400e6), {NO_TRIP_RECENCY}) AS {RECENCY})
                FROM ({statement("user_model_features")}) JOIN recency USING (user_id)
            )""")
    return index_by_user(features.to_pandas())


def _distances_to_trained_centroids(features, trained_labels, expected):
    raw = expected.users("user_model_features").to_numpy(float)
    centroids = brute_force.cluster_means(
        brute_force.standardize(raw), trained_labels.to_numpy()
    )
    return brute_force.distances(
        brute_force.standardize(features.to_numpy(float), raw), centroids
    )


def _recompute_persona_history(expected):
    """Return persona history rows in month order, recomputing each month from scratch."""
    months = expected.query(
        """SELECT DISTINCT date_trunc('month', session_start)::DATE FROM sessions
           WHERE session_start > TIMESTAMP '2023-01-04' ORDER BY 1"""
    )[0].to_pylist()
    history, previous_personas = [], {}
    for month in months:
        assignments = expected.query(
            f"""WITH earlier AS (
                    FROM sessions WHERE session_start < DATE '{month}' + INTERVAL 1 MONTH
                )
                FROM (WITH sessions AS (FROM earlier) FROM ({statement("persona_perks")}))"""
        )
        for user in assignments.to_pylist():
            history.append(
                (month, *user.values(), previous_personas.get(user["user_id"]))
            )
            previous_personas[user["user_id"]] = user["persona"]
    return history
