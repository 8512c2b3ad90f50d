"""Dealing series out to tasks. Each fit sees one series or fold, whose length the calendar bounds."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    collect_list,
    flatten,
    inline,
    lit,
    nanvl,
    sort_array,
    struct,
)

from tillcast.operators.columns import Keys
from tillcast.operators.folds import TEST, TRAIN
from tillcast.session import get_parallelism

# Features are cut to this many decimals, so that sines which differ only by floating point noise are equal.
FEATURE_DECIMALS = 9

# Enough series to fill array operations, few enough for a task's working set to stay under 100 MB.
SERIES_PER_CHUNK = 256

Series = Any
Outcome = Mapping[str, Any]
Forecaster = Callable[[np.ndarray, np.ndarray], np.ndarray]


def map_chunks(
    rows: DataFrame,
    compute: Callable[[list[Series]], list[Outcome]],
    added: Mapping[str, str],
) -> DataFrame:
    """Add the ``added`` columns (name to type), which ``compute`` returns by name for each row of a chunk.

    Names that it leaves out are null. The rows are few bytes but much work, so they are first spread evenly.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_PER_CHUNK):
                chunk = batch[start : start + SERIES_PER_CHUNK]
                outcomes = compute(list(chunk.itertuples(index=False)))
                columns = {
                    name: [outcome.get(name) for outcome in outcomes] for name in added
                }
                yield chunk.assign(
                    **{
                        name: pd.Series(values, chunk.index, object)
                        for name, values in columns.items()
                    }
                )

    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in [*rows.dtypes, *added.items()]
    )
    return rows.repartition(get_parallelism(rows.sparkSession)).mapInPandas(run, schema)


def map_series(
    rows: DataFrame, compute: Callable[[Series], Outcome], added: Mapping[str, str]
) -> DataFrame:
    """``map_chunks`` for a computation that takes one row at a time."""
    return map_chunks(rows, lambda chunk: [compute(series) for series in chunk], added)


def predict_folds(
    folds: DataFrame, keys: Keys, features: Sequence[str], forecaster: Forecaster
) -> DataFrame:
    """Fit a fresh model for every series and fold, and return the test months' ``actual`` and ``predicted``.

    ``forecaster`` gets the features of all the fold's months (one row per feature) but the sales of the
    training months only, so test sales cannot leak into a fit. It returns one prediction per test month, NaN
    where it has none; those become null.
    """
    fold = [*keys, "fold", "n_train", "n_test"]
    month = struct(
        "month_end",
        "role",
        "sales",
        array(*features).cast("array<double>").alias("features"),
    )
    months = sort_array(collect_list(month))
    training = F.filter(months, lambda row: row["role"] == TRAIN)
    tests = F.filter(months, lambda row: row["role"] == TEST)
    per_fold = folds.groupBy(*fold).agg(
        flatten(months["features"]).alias("features"),
        training["sales"].alias("labels"),
        tests["month_end"].alias("month_end"),
        tests["sales"].alias("actual"),
    )

    def predict(row: Series) -> Outcome:
        matrix = np.ascontiguousarray(row.features.reshape(-1, len(features)).T)
        return {"predicted": forecaster(matrix.round(FEATURE_DECIMALS), row.labels)}

    predictions = map_series(per_fold, predict, {"predicted": "array<double>"})
    scored = predictions.select(
        *fold, inline(arrays_zip("month_end", "actual", "predicted"))
    )
    return scored.withColumn("predicted", nanvl("predicted", lit(None)))
