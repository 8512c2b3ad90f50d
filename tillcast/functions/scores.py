"""Forecast error metrics, aggregated over the double columns ``actual`` and ``predicted``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, sqrt, try_divide

from tillcast.functions.numeric import square

SCORE_NAMES = ("mae", "mape_pct", "rmse")


def residual() -> Column:
    """Return ``actual`` minus ``predicted``."""
    return col("actual") - col("predicted")


def mae() -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(residual()))


def mape_pct() -> Column:
    """Compute the mean absolute percentage error over non-zero actuals; null if there are none."""
    return 100 * avg(F.abs(try_divide(residual(), col("actual"))))


def rmse() -> Column:
    """Compute the root mean squared error.

    The MAE is used as a lower bound, since rounding could put the result just below it when all errors are equal.
    """
    return greatest(sqrt(avg(square(residual()))), mae())


def error_metrics() -> list[Column]:
    """Return the ``mae``, ``mape_pct`` and ``rmse`` aggregate columns."""
    return [mae().alias("mae"), mape_pct().alias("mape_pct"), rmse().alias("rmse")]
