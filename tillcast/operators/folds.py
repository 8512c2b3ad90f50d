"""Expanding-window train/test splits for time series cross-validation.

With n months and k folds, every fold tests floor(n / (k + 1)) months and trains on all months before them.
The last fold ends on the last month, so the remainder goes to the first training set.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    when,
)

from tillcast.operators.columns import Keys
from tillcast.operators.monthly import month_window

N_FOLDS = 6
TRAIN = "train"
TEST = "test"


def expanding_folds(
    monthly_df: DataFrame, keys: Keys, n_folds: int = N_FOLDS
) -> DataFrame:
    """Explode each row into the folds it belongs to, adding ``fold``, ``n_train``, ``n_test`` and ``role``.

    Series too short to give every fold a test month are omitted.
    """
    position = col("_position")
    n_train = col("n_train")
    n_test = col("n_test")
    series_window = month_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = monthly_df.withColumns(
        {
            "_position": row_number().over(month_window(keys)),
            "_n": count("*").over(series_window),
        }
    )
    return (
        numbered.withColumn("n_test", floor(col("_n") / (n_folds + 1)))
        .filter(n_test > 0)
        .withColumn("fold", explode(sequence(lit(1), lit(n_folds))))
        .withColumn("n_train", col("_n") - (n_folds + 1 - col("fold")) * n_test)
        .filter(position <= n_train + n_test)
        .withColumn("role", when(position <= n_train, TRAIN).otherwise(TEST))
        .select(*monthly_df.columns, "fold", "n_train", "n_test", "role")
    )


@dataclass(frozen=True)
class CalendarFold:
    """A fold with the same cutoff dates for all series, so test months cannot leak into a shared model."""

    number: int
    first_test_month: date
    last_test_month: date

    @property
    def is_train(self) -> Column:
        return col("month_end") < self.first_test_month

    @property
    def is_test(self) -> Column:
        return col("month_end").between(self.first_test_month, self.last_test_month)


def distinct_months(df: DataFrame) -> list[date]:
    """Return the sorted distinct months of all series. At most one row per calendar month is collected."""
    return sorted(row.month_end for row in df.select("month_end").distinct().collect())


def calendar_folds(df: DataFrame, n_folds: int = N_FOLDS) -> list[CalendarFold]:
    """Return expanding-window folds over the months of all series, or an empty list if there are too few months."""
    months = distinct_months(df)
    test_size = len(months) // (n_folds + 1)
    if test_size == 0:
        return []
    test_starts = range(len(months) - n_folds * test_size, len(months), test_size)
    return [
        CalendarFold(number, months[i], months[i + test_size - 1])
        for number, i in enumerate(test_starts, 1)
    ]


def holdout_fold(df: DataFrame, n_months: int) -> CalendarFold | None:
    """Return a fold that holds out the latest ``n_months`` months, or None if no training months remain."""
    months = distinct_months(df)
    return (
        CalendarFold(1, months[-n_months], months[-1])
        if len(months) > n_months
        else None
    )
