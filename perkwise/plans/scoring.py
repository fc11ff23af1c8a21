"""Assign users to segments with a k-means model trained earlier or on other users."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from perkwise.clustering.kmeans import KMeansModel
from perkwise.clustering.scaling import Scaler
from perkwise.clustering.storage import Model
from perkwise.features import travel
from perkwise.features.cohort import Cohort
from perkwise.features.totals import UserTotals
from perkwise.plans.clusters import train_kmeans
from perkwise.sources.sinks import read_json_document, write_json_document
from perkwise.sources.warehouse import Source
from perkwise.workspace import materialize, resolve_output_folder


@dataclass(frozen=True, eq=False)
class Scorer:
    """A fitted pipeline that assigns clusters from `travel.undated_model_features`.

    Attributes:
        horizon: the latest check-out in the training data, the fixed reference time for recency.
    """

    horizon: datetime | None
    scaler: Scaler
    kmeans: KMeansModel

    @classmethod
    def train(cls, users: DataFrame) -> Scorer:
        """Fit a scorer on materialized user features."""
        horizon = travel.get_latest_check_out(users)
        return cls(horizon, *train_kmeans(travel.with_recency(users, horizon)).steps)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a scorer written by `save`."""
        document = read_json_document(spark, path)
        horizon = document["horizon"] and datetime.fromisoformat(document["horizon"])
        return cls(horizon, *Model.from_document(document["model"]).steps)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorer as JSON, overwriting any existing one."""
        model = Model(self.scaler, self.kmeans).to_document()
        horizon = self.horizon and self.horizon.isoformat()
        write_json_document(spark, {"horizon": horizon, "model": model}, path)

    def scaled(self, users: DataFrame) -> DataFrame:
        """Add recency and apply the fitted scaler to the user features."""
        return self.scaler.transform(travel.with_recency(users, self.horizon))

    def label_trained(self, users: DataFrame) -> DataFrame:
        """Scale the training users' features and add their cluster and distance to its centroid."""
        return self.kmeans.transform(self.scaled(users))

    def score(self, users: DataFrame) -> DataFrame:
        """Scale any users' features and add the nearest cluster and distance to its centroid."""
        return self.kmeans.for_new_users().transform(self.scaled(users))


def score_inactive_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train k-means on active users and score inactive users with the saved `model`."""
    path = f"{resolve_output_folder(spark, output_dir, 'score_inactive_users')}/model"
    totals = UserTotals(Cohort.of(spark, source))
    features = {**travel.model_definitions(totals), "is_active": totals.is_active()}
    users = materialize(totals.select(features, inactive_too=True))
    active = users.where("is_active")
    inactive = users.where("NOT is_active")
    Scorer.train(active).save(spark, path)

    scorer = Scorer.load(spark, path)
    scored = scorer.label_trained(active).unionByName(scorer.score(inactive))
    return scored.select("user_id", "is_active", "cluster", "distance")
