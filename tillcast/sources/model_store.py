"""Saving and loading pooled models by run id."""

from dataclasses import asdict

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tillcast.models.pooled import PooledModel
from tillcast.models.settings import BoostingSettings, TreeLimits
from tillcast.workspace import is_output_complete, save_report

_MODEL_FIELDS = "features array<string>, typical_sales double, last_training_month date"


def save_model(
    spark: SparkSession,
    model: PooledModel,
    settings: BoostingSettings,
    limits: TreeLimits,
    folder: str,
    run_id: str,
) -> None:
    """Save the trees in MLlib format, then write a JSON manifest of training metadata that marks the save complete."""
    manifest = {
        "run_id": run_id,
        **model._asdict(),
        **asdict(settings),
        **limits._asdict(),
    }
    manifest.pop("trees").write().overwrite().save(f"{folder}/{run_id}/model")
    manifest_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in manifest.items())
    )
    save_report(manifest_df, f"{folder}/{run_id}/manifest")


def load_model(spark: SparkSession, folder: str, run_id: str) -> PooledModel:
    """Load the model saved under ``run_id``."""
    run_dir = f"{folder}/{run_id}"
    if not is_output_complete(spark, f"{run_dir}/manifest"):
        raise FileNotFoundError(
            f"No completely saved model has the run id {run_id!r} in {folder}."
        )
    manifest = spark.read.json(f"{run_dir}/manifest", schema=_MODEL_FIELDS).first()
    return PooledModel(GBTRegressionModel.load(f"{run_dir}/model"), *manifest)
