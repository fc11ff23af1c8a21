"""Exact density-based clustering (DBSCAN; Ester et al., 1996).

Users with identical vectors are first deduplicated into one weighted site. One neighbour search
counts each site's neighbours, a second links the core sites within each task, and a connected
components step merges those links across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from perkwise.clustering.neighbours import NeighbourSearch, Tile
from perkwise.clustering.sites import per_user, sites_of
from perkwise.functions.numbers import zero_if_null
from perkwise.operators.components import connected_components, union_pairs
from perkwise.operators.ranking import with_global_row_number
from perkwise.operators.skew import skew_aware_join
from perkwise.workspace import materialize

NOISE = -1
DEFAULT_RADIUS = 0.5
DEFAULT_MIN_NEIGHBOURS = 5


def dbscan(
    users: DataFrame,
    columns: Sequence[str],
    radius: float = DEFAULT_RADIUS,
    min_neighbours: int = DEFAULT_MIN_NEIGHBOURS,
) -> DataFrame:
    """Cluster the materialized users and return user_id, cluster and is_core for each.

    A core user has at least `min_neighbours` users within the radius, itself included. Clusters
    are connected components of core users, numbered from 0 by their smallest core user_id.
    Any other user gets the lowest cluster id among its core neighbours, or `NOISE` if it has none.
    """
    if radius < 0 or min_neighbours < 1:
        raise ValueError(
            "The radius must not be negative, and min_neighbours must be positive."
        )
    sites_df = sites_of(users, columns)
    search = NeighbourSearch.fit(sites_df, radius)
    candidates_df = materialize(
        _find_candidate_members(sites_df, search, min_neighbours)
    )
    if candidates_df.where("is_core").isEmpty():
        return users.select(
            "user_id", lit(NOISE).alias("cluster"), lit(False).alias("is_core")
        )

    min_core_ids_df = _assign_min_core_ids(candidates_df.drop("site"), search)
    members_df = materialize(candidates_df.drop("vector").join(min_core_ids_df, "id"))
    clusters_df = with_global_row_number(
        members_df.where("id = first_core").select("first_core"), "first_core"
    )
    members_df = skew_aware_join(
        members_df, "first_core", clusters_df, "inner", spread_by="id"
    )
    labels_df = members_df.selectExpr("site", "int(number) AS cluster", "is_core")
    return per_user(users, columns, labels_df).fillna(
        {"cluster": NOISE, "is_core": False}
    )


def _find_candidate_members(
    sites_df: DataFrame, search: NeighbourSearch, min_neighbours: int
) -> DataFrame:
    """Return the sites that are core or have at least one neighbour, with an `is_core` flag."""
    count_fn = partial(_count_neighbours, enough=min_neighbours)
    tile_counts_df = search.map_tiles(
        sites_df.drop("site"), count_fn, "id bigint, others bigint"
    )
    counts_df = tile_counts_df.groupBy("id").agg(F.sum("others").alias("others"))
    is_core = col("weight") + zero_if_null("others") >= min_neighbours
    flagged_df = sites_df.join(counts_df, "id", "left").withColumn("is_core", is_core)
    return flagged_df.where("is_core OR others > 0").select(
        "id", "site", "vector", "is_core"
    )


def _assign_min_core_ids(sites_df: DataFrame, search: NeighbourSearch) -> DataFrame:
    """Return the id of each clustered site with the smallest core id in its cluster."""
    schema = "id bigint, node bigint, is_core boolean"
    links_df = materialize(search.map_tiles(sites_df, _link_core_components, schema))
    # A core site that appears in several tiles connects its local components across those tiles.
    min_node = F.min("node").over(Window.partitionBy("id")).alias("lowest")
    edges_df = (
        links_df.where("is_core")
        .select("node", min_node)
        .where("node != lowest")
        .distinct()
    )
    site_nodes_df = links_df.select("id", "node").union(
        sites_df.where("is_core").select("id", "id")
    )
    site_roots_df = skew_aware_join(
        site_nodes_df, "node", connected_components(edges_df), "left", spread_by="id"
    )
    return site_roots_df.groupBy("id").agg(
        F.min(coalesce("root", "node")).alias("first_core")
    )


def _count_neighbours(tile: Tile, enough: int) -> pa.Table:
    """Sum each site's neighbour weights; may stop once they plus its own weight reach `enough`."""
    weights = tile.rows["weight"].to_numpy()
    indices = np.arange(len(weights))
    counts = np.zeros_like(weights)
    for left, right in tile.close_pairs(
        lambda: np.where(weights + counts < enough, indices, -1)
    ):
        np.add.at(counts, left, weights[right])
        np.add.at(counts, right, weights[left])
    return pa.table({"id": tile.rows["id"], "others": counts}).filter(counts > 0)


def _link_core_components(tile: Tile) -> pa.Table:
    """Link each site to its adjacent core components, each identified by its smallest id."""
    ids = tile.rows["id"].to_numpy()
    is_core = tile.rows["is_core"].to_numpy()
    components = np.arange(len(ids))
    is_paired = np.zeros(len(ids), bool)
    sites, cores = [], []
    for left, right in tile.close_pairs(lambda: np.where(is_core, components, -1)):
        is_paired[left] = is_paired[right] = True
        is_core_pair = is_core[left] & is_core[right]
        union_pairs(components, left[is_core_pair], right[is_core_pair])
        # These lists stay small, since a site with many neighbours would itself be a core site.
        is_border_pair = is_core[left] != is_core[right]
        sites.append(np.where(is_core[left], right, left)[is_border_pair])
        cores.append(np.where(is_core[left], left, right)[is_border_pair])
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    paired_cores = np.flatnonzero(is_paired & is_core)
    sites = np.concatenate([*sites, paired_cores])
    cores = np.concatenate([*cores, paired_cores])
    return pa.table(
        {
            "id": ids[sites],
            "node": min_ids[components[cores]],
            "is_core": is_core[sites],
        }
    )
