"""Storage for current forecasts and their version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillcast.operators.evaluation import FORECAST_KEY, get_latest_forecasts
from tillcast.sources.keyed_table import KeyedTable, partition_by_month


class ForecastStore:
    """Deduplicated forecast ``versions``, plus the ``current`` version of each forecast with its ``n_versions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = KeyedTable(
            spark,
            f"{folder}/forecast_versions",
            [*FORECAST_KEY, "forecast_id"],
            partition_by_month(),
        )
        self.current = KeyedTable(
            spark, f"{folder}/current_forecasts", FORECAST_KEY, partition_by_month()
        )

    def log(self, batch: str, log_df: DataFrame) -> None:
        """Upsert log rows and recompute affected forecasts from their versions, so overlapping batches never double count."""
        self.versions.upsert(batch, log_df)
        affected_versions_df = self.versions.lookup(
            log_df.select(*FORECAST_KEY).distinct()
        )
        self.current.upsert(
            batch,
            get_latest_forecasts(affected_versions_df, count("*").alias("n_versions")),
        )
