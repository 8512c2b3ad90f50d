"""Loading gradient boosting settings from the ``model_settings`` table."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillcast.models.settings import BoostingSettings, InvalidSettings, parse_settings
from tillcast.sources.tables import read_table

logger = logging.getLogger(__name__)


def load_settings(
    spark: SparkSession, data_dir: str, name: str = "default"
) -> BoostingSettings:
    """Load the settings stored under ``name``, falling back to the built-in defaults if they are missing or invalid."""
    settings_row = (
        read_table(spark, data_dir, "model_settings")
        .filter(col("settings_name") == name)
        .first()
    )
    if settings_row is None:
        logger.warning("There are no settings named %r; using the built-in ones.", name)
        return BoostingSettings()
    try:
        return parse_settings(settings_row.body)
    except InvalidSettings as error:
        logger.warning(
            "Settings %r are invalid (%s); using the built-in ones.", name, error
        )
        return BoostingSettings()


def load_all_settings(
    spark: SparkSession, data_dir: str
) -> tuple[dict[str, BoostingSettings], dict[str, str]]:
    """Return the valid settings and the error messages for invalid ones, both keyed by name.

    The table is safe to collect: it is hand-written configuration with one row per model and does not grow with the sales data.
    """
    valid_settings, errors = {}, {}
    for name, body in sorted(read_table(spark, data_dir, "model_settings").collect()):
        try:
            valid_settings[name] = parse_settings(body)
        except InvalidSettings as error:
            errors[name] = str(error)
    return valid_settings, errors
