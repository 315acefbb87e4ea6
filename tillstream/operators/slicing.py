"""Mitigate skew by range-partitioning the rows of hot keys into slices that can be processed in parallel."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

SLICE_COLUMN = "_slice"

# Session config: keys with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_CONF = "spark.tillstream.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "50000"

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return the sorted slice boundaries (``_cuts``) for each hot key, or None if no key is hot.

    A key is hot if it has more rows than the average shuffle partition. Boundaries are quantiles of a sample,
    so slices are balanced even when rows are clustered in time. They affect only load balancing, never the
    results.
    """
    spark = df.sparkSession
    total_rows = df.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
    rows_per_slice = max(
        int(spark.conf.get(MIN_SLICE_ROWS_CONF, _DEFAULT_MIN_SLICE_ROWS)),
        total_rows // num_slices,
    )
    hot_key_threshold = max(rows_per_slice, total_rows // num_partitions)
    if total_rows <= hot_key_threshold:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_fraction = samples_per_slice / rows_per_slice
    ordered_window = Window.partitionBy(*keys).orderBy("_cut")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = (
        df.select(*keys, F.struct(*order).alias("_cut"))
        .sample(sample_fraction, seed=0)
        .withColumns(
            {
                "_rank": F.row_number().over(ordered_window),
                "_sampled": F.count("*").over(unbounded_window),
            }
        )
        .where(
            (F.col("_sampled") >= hot_key_threshold * sample_fraction)
            & (F.col("_rank") % samples_per_slice == 0)
        )
        .limit(2 * _MAX_SLICES)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
        .toArrow()
    )
    logger.info(
        "%d values of %s are hot and cut into slices of about %d rows",
        boundaries.num_rows,
        keys,
        rows_per_slice,
    )
    return boundaries if boundaries.num_rows else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-hot keys and the rows of hot keys, the latter with a ``_slice`` index following ``order``."""
    # find_slice_boundaries returns at most 2 * _MAX_SLICES boundaries, which limits the size of this broadcast.
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(boundaries))
    sliced = df.join(hot_keys, list(keys)).withColumn(SLICE_COLUMN, F.lit(0))
    # Binary search for the number of boundaries at or before the row, one bit per step.
    for bit in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        candidate_index = F.col(SLICE_COLUMN) + 2**bit
        reached_boundary = F.try_element_at("_cuts", candidate_index) <= F.struct(
            *order
        )
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            F.when(reached_boundary, candidate_index).otherwise(F.col(SLICE_COLUMN)),
        )
    return df.join(hot_keys, list(keys), "left_anti"), sliced.drop("_cuts")
