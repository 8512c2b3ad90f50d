"""Long-format report of fit metrics, coefficients, residuals and diagnostics for seasonal ARIMA models."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    log,
    posexplode,
    size,
    sqrt,
    struct,
)

from tillcast.functions.dates import shift_month
from tillcast.models.arima import (
    FITTED,
    ORDER_COLUMNS,
    residual_diagnostics,
    information_criterion,
    coefficient_tests,
)
from tillcast.operators.columns import Keys, melt

_VALUE_COLUMNS = (
    "n_months",
    "actual",
    "value",
    "std_error",
    "z",
    "p_value",
    "lower_95",
    "upper_95",
)
_DIAGNOSTICS = ("ljung_box", "jarque_bera", "skewness", "kurtosis", "variance_ratio")


def _fit_metric_rows(models: DataFrame, keep_cols: Keys) -> DataFrame:
    n_used = size("errors")
    metrics = {
        **{name: col(name) for name in (*ORDER_COLUMNS, "log_likelihood", "aic")},
        "n_used": n_used,
        "bic": information_criterion(log(n_used)),
        "hqic": information_criterion(2 * log(log(n_used))),
    }
    return melt(
        models,
        keep_cols,
        {name: value.cast("double") for name, value in metrics.items()},
        "item",
        "value",
    )


def _standardised_residual_rows(models: DataFrame, keep_cols: Keys) -> DataFrame:
    n_used = size("errors")
    start_month = shift_month("first_month", (col("n_months") - n_used).cast("int"))
    months = arrays_zip("errors", F.slice("values", -n_used, n_used).alias("actual"))
    exploded = models.select(
        *keep_cols,
        "sigma2",
        start_month.alias("first"),
        posexplode(months).alias("step", "month"),
    )
    return exploded.select(
        *keep_cols,
        shift_month("first", col("step")).cast("string").alias("item"),
        col("month.actual").cast("double").alias("actual"),
        (col("month.errors") / sqrt("sigma2")).alias("value"),
    )


def _diagnostic_rows(models: DataFrame, keep_cols: Keys) -> DataFrame:
    """Return one row per series and diagnostic. Constant residuals cannot be tested, so their results are null."""
    diagnostics = models.select(*keep_cols).join(
        residual_diagnostics(models, keep_cols), list(keep_cols), "left"
    )
    structs = [
        struct(
            lit(name).alias("item"),
            col(name).alias("value"),
            (
                col(f"{name}_p")
                if f"{name}_p" in diagnostics.columns
                else lit(None).cast("double")
            ).alias("p_value"),
        )
        for name in _DIAGNOSTICS
    ]
    return diagnostics.select(*keep_cols, inline(array(*structs)))


def full_summary(models: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per fitted series, ``section`` and ``item``, given the materialized output of ``auto_arima``."""
    fitted = models.filter(col("status") == FITTED)
    keep_cols = [*keys, "n_months"]
    sections = {
        "model": _fit_metric_rows(fitted, keep_cols),
        "term": coefficient_tests(fitted, keep_cols).withColumnsRenamed(
            {"term": "item", "estimate": "value"}
        ),
        "error": _standardised_residual_rows(fitted, keep_cols),
        "check": _diagnostic_rows(fitted, keep_cols),
    }
    section_dfs = (df.withColumn("section", lit(name)) for name, df in sections.items())
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    return report.select(*keys, "section", "item", *_VALUE_COLUMNS)
