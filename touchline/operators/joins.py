"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Upper bound on the bytes a broadcast side may hold (measured, not estimated from the plan).
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _width(name: str, dtype) -> Column:
    """Bytes a value of one column takes: its encoded length for strings and binaries, its JSON
    length for nested values, eight bytes otherwise (a fixed-width slot)."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)) + F.lit(8)
    return F.lit(8)


def sized_broadcast(dim: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when one pass over it shows at most ``max_rows`` rows and
    ``max_bytes`` bytes.

    Dimensions here have one row per match or per rostered player, so they grow with the
    number of matches; above either bound the join falls back to a shuffled join, where
    adaptive execution can still split a skewed key. A small dimension stays cached after
    its measurement, so the broadcast reuses the rows just measured.
    """
    counted = dim.cache()
    widths = [_width(f.name, f.dataType) for f in dim.schema.fields]
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    n, size = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    if n <= max_rows and size <= max_bytes:
        return F.broadcast(counted)
    counted.unpersist()
    return dim
