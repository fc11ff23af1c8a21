"""Reference implementations of clustering algorithms and metrics for inputs that fit in memory."""

import numpy as np


def standardize(vectors, reference=None):
    reference = vectors if reference is None else reference
    stddevs = np.where(np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf)
    return (vectors - reference.mean(axis=0)) / stddevs


def distances(left, right):
    return np.array([np.linalg.norm(left - vector, axis=1) for vector in right]).T


def principal_axes(vectors, variance_threshold=None):
    """Return the principal axes and their explained variance ratios, computed by SVD."""
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
    ratios = singular_values**2 / np.sum(singular_values**2)
    n_components = (
        len(axes)
        if variance_threshold is None
        else np.argmax(np.cumsum(ratios) >= variance_threshold) + 1
    )
    return axes[:n_components], ratios[:n_components]


def cluster_means(vectors, labels):
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def sum_of_squares(vectors, labels):
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    return np.sum((vectors - cluster_means(vectors, labels)[cluster_indices]) ** 2)


def lloyd(vectors, centroids):
    """Return labels and centroids from Lloyd's algorithm. Empty clusters keep their centroids."""
    labels, centroids = None, centroids.copy()
    for _ in range(300):
        previous_labels = labels
        labels = distances(vectors, centroids).argmin(axis=1)
        centroids[np.unique(labels)] = cluster_means(vectors, labels)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def kmeans_inertias(vectors, k):
    """Return the within-cluster sum of squares for each of ten k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = vectors[[rng.integers(len(vectors))]]
        while len(centroids) < k:
            weights = distances(vectors, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=weights / weights.sum())]
            )
        inertias.append(sum_of_squares(vectors, lloyd(vectors, centroids)[0]))
    return inertias


def gaussian_log_density(vectors, members):
    covariance = np.cov(members.T, bias=True) + 1e-6 * np.eye(vectors.shape[1])
    offsets = vectors - members.mean(axis=0)
    squared_mahalanobis = np.sum(
        offsets * np.linalg.solve(covariance, offsets.T).T, axis=1
    )
    return -(squared_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2


def ward(vectors, k):
    """Return Ward cluster labels, merging from singletons with Lance-Williams cost updates."""
    labels = np.arange(len(vectors))
    sizes = np.ones(len(vectors))
    costs = distances(vectors, vectors) ** 2
    np.fill_diagonal(costs, np.inf)
    min_costs = costs.min(axis=1)
    for _ in range(len(vectors) - k):
        a = min_costs.argmin()
        b = costs[a].argmin()
        stale_rows = np.flatnonzero(
            (np.minimum(costs[a], costs[b]) == min_costs) & (min_costs < np.inf)
        )
        merged = (
            (sizes + sizes[a]) * costs[a]
            + (sizes + sizes[b]) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = merged / (sizes + sizes[a] + sizes[b])
        costs[b] = costs[:, b] = np.inf
        min_costs[stale_rows] = costs[stale_rows].min(axis=1)
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return labels


def dbscan(vectors, radius, min_neighbours):
    """Return DBSCAN labels and the core point mask. Expects vectors sorted by user ID."""
    adjacency = distances(vectors, vectors) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    labels = np.full(len(vectors), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] == -1:
            cluster, frontier = labels.max() + 1, [seed]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels == -1)
                labels[reached] = cluster
                frontier = np.flatnonzero(reached & is_core)
    return labels, is_core


def silhouettes(vectors, labels, power=1):
    """Return each row's mean intra-cluster distance, mean nearest-cluster distance and silhouette.

    The intra-cluster distance is NaN for singleton clusters.
    """
    membership = labels[:, None] == np.unique(labels)
    distance_sums = distances(vectors, vectors) ** power @ membership
    peer_counts = membership @ membership.sum(axis=0) - 1
    intra_dist = distance_sums[membership] / np.where(
        peer_counts > 0, peer_counts, np.nan
    )
    inter_dist = np.where(
        membership, np.inf, distance_sums / membership.sum(axis=0)
    ).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return (
        intra_dist,
        inter_dist,
        np.nan_to_num(
            (inter_dist - intra_dist) / np.where(max_dist > 0, max_dist, np.nan)
        ),
    )


def overlap_ratios(vectors, labels):
    """Return each cluster's scatter and the matrix of pairwise Davies-Bouldin ratios."""
    centroids = cluster_means(vectors, labels)
    scatters = distances(vectors, centroids).mean(
        axis=0, where=labels[:, None] == np.unique(labels)
    )
    centroid_distances = distances(centroids, centroids)
    return scatters, (scatters[:, None] + scatters) / np.where(
        centroid_distances > 0, centroid_distances, np.inf
    )


def davies_bouldin(vectors, labels):
    return overlap_ratios(vectors, labels)[1].max(axis=1).mean()


def adjusted_rand_index(labels_a, labels_b):
    """Return the fraction of row pairs on which two clusterings agree, adjusted for chance."""
    left, right = np.triu_indices(len(labels_a), 1)
    same_in_a = labels_a[left] == labels_a[right]
    same_in_b = labels_b[left] == labels_b[right]
    expected_agreement = (
        same_in_a.mean() * same_in_b.mean() + (~same_in_a).mean() * (~same_in_b).mean()
    )
    return (np.mean(same_in_a == same_in_b) - expected_agreement) / (
        1 - expected_agreement
    )
