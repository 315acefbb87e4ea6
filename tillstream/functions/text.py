"""String column expressions that treat both null and the empty string as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "-1"


def is_empty(text: Column | str) -> Column:
    """Return whether the text is null or ``""``. The result is never null."""
    return F.coalesce(text, F.lit("")) == ""


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def or_default(text: Column | str, default: str = UNKNOWN) -> Column:
    """Replace null or empty text with ``default``."""
    return F.coalesce(null_if_empty(text), F.lit(default))


def extract_delimited_part(text: Column | str, position: int) -> Column:
    """Piece ``number`` (from 1) of a value such as ``23_Food_Snacks``; unknown if missing or empty."""
    return or_default(F.split_part(text, F.lit("_"), F.lit(position)))


def join_sorted_distinct(values: Column) -> Column:
    """Deduplicate and sort an array, then join its values with commas."""
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def java_hash(text: Column | str) -> Column:
    """Compute Java's ``String.hashCode``, so keys map to the same partitions as they do for JVM producers."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(text, "UTF-16BE")), F.lit(".{4}"), 0
    )
    unsigned_hash = F.aggregate(
        code_units,
        F.lit(0).cast("long"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("long"))
        % 2**32,
    )
    return ((unsigned_hash + 2**31) % 2**32 - 2**31).cast("int")
