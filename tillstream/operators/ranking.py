"""Select the first, last or top N rows per key.

Rows are reduced within each input partition before the shuffle, so a hot key sends few rows to its task. Spark does
this automatically for a filter on ``row_number``; it appears in the plan as a partial ``WindowGroupLimit``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    places: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``places`` rows per key by ``order``, numbered from 1 in the column ``name``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).where(F.col(name) <= places)


def first_per(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest ``order`` per key, treating null as less than any value."""
    return top_per(rows, keys, order, 1, "_place").drop("_place")


def last_per(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the largest ``order`` per key, treating null as less than any value."""
    return first_per(rows, keys, [F.desc(column) for column in order])


def first_with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Compute ``first_per`` as an aggregation, adding ``aggregates`` over all of a key's rows. Supports streaming."""
    non_key_struct = F.struct(*[name for name in rows.columns if name not in keys])
    first_row = F.min_by(non_key_struct, F.struct(*order)).alias("_first")
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(first_row, *agg_columns)
        .select(*keys, "_first.*", *aggregates)
    )


def first_arrivals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Compute ``first_per`` on an update-mode stream, emitting each key once, in the first micro-batch that has it.

    ``dropDuplicates`` would keep an arbitrary row from that micro-batch and shuffle all the others.
    """
    timestamped = rows.withColumn("_delivered_at", F.current_timestamp())
    first_rows = first_with_totals(
        timestamped, keys, order, _new=F.min("_delivered_at") == F.max("_delivered_at")
    )
    return first_rows.where("_new").drop("_delivered_at", "_new")
