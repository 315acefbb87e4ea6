"""Mergeable, bounded-size HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%. Small sets are counted almost exactly.
_REGISTER_BITS = 14


def distinct_sketch(text: Column | str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are prefixed because the sketch would skip ``""``."""
    return F.hll_sketch_agg(F.concat(F.lit(":"), text), _REGISTER_BITS)
