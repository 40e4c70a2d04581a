"""Training and loading of ML models, which are versioned in the warehouse alongside its tables."""

import uuid

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from skyledger.sources.warehouse import Warehouse


def train_model(
    warehouse: Warehouse,
    name: str,
    stages: list[Estimator | Transformer],
    train_df: DataFrame,
) -> None:
    """Fit a pipeline and publish it under ``name``. If the training data is empty, the model predicts null."""
    if train_df.isEmpty():
        stages = [
            SQLTransformer(
                statement="SELECT *, double(NULL) AS prediction FROM __THIS__"
            )
        ]
    model_dir = f"models/{name}-{uuid.uuid4().hex}"
    with warehouse.update(**{f"{name}_model": model_dir}):
        Pipeline(stages=stages).fit(train_df).save(f"{warehouse.root}/{model_dir}")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model published under ``name``."""
    return PipelineModel.load(f"{warehouse.root}/{warehouse.marks[f'{name}_model']}")
