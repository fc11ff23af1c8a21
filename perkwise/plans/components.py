"""Jobs that run principal component analysis (PCA) on user features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from perkwise.clustering.pca import Projection
from perkwise.clustering.points import Points, assemble_vector
from perkwise.clustering.scaling import Moments
from perkwise.features import summary, travel
from perkwise.features.cohort import Cohort
from perkwise.sources.sinks import create_local_df
from perkwise.sources.warehouse import Source
from perkwise.workspace import materialize


def pca_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each user's standardized model features onto the first two components for plotting."""
    users = travel.model_features(Cohort.of(spark, source))
    projection = Projection.fit(Moments.of(Points.of(users))).leading(2)
    return projection.transform(users).select("user_id", "pc1", "pc2")


def pca_variance(
    spark: SparkSession, source: Source, variance_share: float = 0.95
) -> DataFrame:
    """Return the explained variance per component for the raw and standardized summary features.

    components_needed is the minimum number of components that together explain `variance_share`.
    """
    moments = Moments.of(Points.of(_materialize_summary_features(spark, source)))
    rows = []
    for scaling, standardize in (("raw", False), ("standardized", True)):
        projection = Projection.fit(moments, standardize)
        if n_components := len(projection.explaining(variance_share).axes):
            rows += [
                (scaling, *stats, n_components)
                for stats in projection.explained_variance()
            ]
    schema = """scaling string, component int, variance_ratio double, cumulative_ratio double,
                components_needed int"""
    return create_local_df(spark, rows, schema)


def pca_loadings(
    spark: SparkSession, source: Source, variance_share: float = 0.95
) -> DataFrame:
    """Return standardized summary feature loadings on the components explaining `variance_share`."""
    moments = Moments.of(Points.of(_materialize_summary_features(spark, source)))
    projection = Projection.fit(moments).explaining(variance_share)
    rows = [
        (component, feature, loading)
        for component, axis in enumerate(projection.axes, start=1)
        for feature, loading in zip(projection.columns, axis, strict=True)
    ]
    return create_local_df(spark, rows, "component int, feature string, loading double")


def pca_reduced_features(
    spark: SparkSession, source: Source, variance_share: float = 0.9
) -> DataFrame:
    """Return each user's scores on the summary feature components explaining `variance_share`."""
    users = _materialize_summary_features(spark, source)
    projection = Projection.fit(Moments.of(Points.of(users))).explaining(variance_share)
    scores = posexplode(assemble_vector(projection.output_columns)).alias(
        "position", "score"
    )
    scored = projection.transform(users).select("user_id", scores)
    return scored.selectExpr("user_id", "position + 1 AS component", "score")


def _materialize_summary_features(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(summary.summary_features(Cohort.of(spark, source)))
