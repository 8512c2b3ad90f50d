"""Join per-word hashes to an index of any size, using a bitmap pre-filter to avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, shiftright

from tillcast.llm.expressions import hash_to_bit
from tillcast.operators.lookup import broadcast_if_small
from tillcast.workspace import materialize

# Maximum number of 64-bit rows in the bitmap filter, regardless of index size.
BITMAP_FILTER_SIZE = 2**20


def join_with_bitmap_filter(
    probes: DataFrame,
    index: DataFrame,
    join_key: str,
    passthrough_cols: Sequence[Column | str],
) -> DataFrame:
    """Inner-join the ``passthrough_cols`` of ``probes`` to ``index`` on the 64-bit hash column ``join_key``.

    A broadcast bitmap of the index keys drops nearly all unmatched rows map-side, and ``passthrough_cols`` are
    evaluated only for the remaining rows. The index itself is broadcast if its measured size is small. Otherwise this
    is a regular shuffle join that relies on adaptive query execution to split skewed keys.
    """
    index = materialize(index)
    bucket = shiftright(join_key, 6).bitwiseAND(BITMAP_FILTER_SIZE - 1)
    bit_mask = hash_to_bit(col(join_key))
    bitmap = index.groupBy(bucket.alias("cell")).agg(bit_or(bit_mask).alias("bits"))
    candidates = (
        probes.withColumn("cell", bucket)
        .join(broadcast(bitmap), "cell")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
    )
    return candidates.select(join_key, *passthrough_cols).join(
        broadcast_if_small(index), join_key
    )
