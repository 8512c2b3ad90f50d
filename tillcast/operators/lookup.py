"""Join helpers that check the size of the smaller side before broadcasting it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillcast.operators.columns import Keys

BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 24
_BYTES_PER_SLOT = 9


def _content_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on a value's size in bytes, excluding its own field or array slot."""
    zero = lit(0).cast("long")
    if isinstance(data_type, StructType):
        field_sizes = (
            _BYTES_PER_FIELD + _content_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(field_sizes, zero)
    if isinstance(data_type, ArrayType):
        item_sizes = transform(
            value,
            lambda item: _BYTES_PER_SLOT + _content_bytes(item, data_type.elementType),
        )
        return coalesce(aggregate(item_sizes, zero, lambda acc, size: acc + size), zero)
    return (
        coalesce(octet_length(value), zero)
        if isinstance(data_type, (StringType, BinaryType))
        else zero
    )


def _row_bytes(df: DataFrame) -> Column:
    return _content_bytes(struct("*"), df.schema)


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if it fits ``broadcast_bytes``; larger ones use a shuffle join."""
    (total_bytes,) = df.agg(F.sum(_row_bytes(df))).first()
    return broadcast(df) if (total_bytes or 0) <= broadcast_bytes else df


def attach_group_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Keys,
    size_col: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join ``stats`` (materialized, one row per group) to ``df``, handling skewed and high-cardinality keys.

    ``stats`` is broadcast if it fits ``broadcast_bytes``. Otherwise, if k rows fit, only groups with more than 1/k
    of the ``size_col`` total are broadcast; there are fewer than k of them. The rest use a shuffle join.
    """
    row_bytes = _row_bytes(stats)
    join_keys = list(keys)
    total_bytes, max_row_bytes, total_size = stats.agg(
        F.sum(row_bytes), F.max(row_bytes), F.sum(size_col)
    ).first()
    if (total_bytes or 0) <= broadcast_bytes:
        return df.join(broadcast(stats), join_keys)
    hot_key_stats = stats.filter(
        col(size_col) > total_size / max(1, broadcast_bytes // max_row_bytes)
    )
    remaining_df = df.join(
        broadcast(hot_key_stats.select(*keys)), join_keys, "left_anti"
    )
    return df.join(broadcast(hot_key_stats), join_keys).unionByName(
        remaining_df.join(stats, join_keys)
    )
