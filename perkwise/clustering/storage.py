"""A pipeline model of fitted steps that can be saved, loaded and applied to new users."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from perkwise.clustering.kmeans import KMeansModel
from perkwise.clustering.mixture import MixtureModel
from perkwise.clustering.pca import Projection
from perkwise.clustering.scaling import Scaler
from perkwise.clustering.ward import WardModel
from perkwise.sources.sinks import read_json_document, write_json_document

Step = Scaler | Projection | KMeansModel | MixtureModel | WardModel

_STEP_TYPES = {step_type.__name__: step_type for step_type in Step.__args__}


class Model:
    """Fitted steps that are applied in order, such as scaling, PCA and k-means."""

    def __init__(self, *steps: Step):
        self.steps = steps

    def transform(self, users: DataFrame) -> DataFrame:
        """Apply each step to the users in order."""
        for step in self.steps:
            users = step.transform(users)
        return users

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON, overwriting any existing model at `path`."""
        write_json_document(spark, self.to_document(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by `save`, with no loss of precision."""
        return cls.from_document(read_json_document(spark, path))

    def to_document(self) -> list[dict]:
        """Serialize the steps to JSON-compatible dicts."""
        return [
            {"kind": type(step).__name__}
            | {name: np.asarray(value).tolist() for name, value in asdict(step).items()}
            for step in self.steps
        ]

    @classmethod
    def from_document(cls, document: list[dict]) -> Model:
        """Deserialize a model from the output of `to_document`."""
        return cls(*(_deserialize_step(**fields) for fields in document))


def _deserialize_step(kind: str, columns: list[str], **params) -> Step:
    arrays = {
        name: np.array(value)
        for name, value in params.items()
        if isinstance(value, list)
    }
    return _STEP_TYPES[kind](tuple(columns), **(params | arrays))
