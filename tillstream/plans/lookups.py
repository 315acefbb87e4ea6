"""Jobs that maintain and audit the lookup key space."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.functions.numbers import parse_amount_or_zero, sum_money
from tillstream.functions.text import is_empty, or_default
from tillstream.operators.enrichment import parse_department_fields
from tillstream.operators.lookups import load_current_lookups, build_key_history
from tillstream.operators.ranking import first_per, last_per
from tillstream.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    running_count,
)
from tillstream.plans.paid_lines import read_payments
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.changes import CHANGE_ORDER
from tillstream.sources.lookups import (
    CORRECTION_ORDER,
    pivot_dimensions,
    read_corrections,
    read_entries,
)
from tillstream.sources.tables import LINE_FEED

__all__ = ["lookup_dimensions", "lookup_merge", "lookup_history", "lookup_miss_report"]


def lookup_dimensions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the key space into a typed table for each of the five dimensions that enrich a paid line.

    Each table is named after its dimension and is unique on ``lookup_id``. It holds the raw value and the parsed
    values used for enrichment: an ``amount`` (0 if invalid), or a ``code`` and any department names ("-1" if empty).
    Returns the union of all five tables.
    """
    sink = Output(spark, output)
    entries = read_entries(spark, source)
    value = F.col("raw_value")
    department_fields = parse_department_fields(value)
    dimension_columns: dict[str, dict[str, Column]] = {
        "adjustment": {"amount": parse_amount_or_zero(value)},
        "buyer": {"code": or_default(value)},
        "department": {"code": department_fields.pop("dept_id"), **department_fields},
        "category": {"code": or_default(value)},
        "brand": {"code": or_default(value)},
    }
    tables = {
        name: sink.save(
            name,
            pivot_dimensions(entries, name)
            .toDF("lookup_id", "raw_value")
            .withColumns(columns),
        )
        for name, columns in dimension_columns.items()
    }
    return union_all(
        table.select(F.lit(name).alias("dimension"), "*")
        for name, table in tables.items()
    )


def lookup_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the logged corrections into the ``lookup_entries`` table, which is initialized from the bulk load.

    The latest correction per key wins, so the merge is idempotent. A failed merge leaves the table unchanged.
    ``changed_at`` is null for a key that was never corrected. Set ``Settings.lookup_table`` to this table to
    enrich paid lines from it.
    """
    entries = (
        read_entries(spark, source)
        .distinct()
        .withColumn("changed_at", F.lit(None).cast("timestamp"))
    )
    table = Output(spark, output).table(
        "lookup_entries", entries.schema, ["lookup_key"]
    )
    if not table.exists():
        table.replace(entries)
    latest_corrections = last_per(
        read_corrections(spark, source), ["lookup_key"], CORRECTION_ORDER
    )
    table.upsert(
        latest_corrections.where("present"),
        delete=latest_corrections.where("NOT present"),
    )
    return table.read()


def lookup_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each lookup key for point-in-time enrichment of past lines.

    ``valid_from`` is inclusive and null for a bulk-loaded value; ``valid_to`` is exclusive and null for the
    current value. Overwrites the ``lookup_history`` table.
    """
    corrections = read_corrections(spark, source)
    states = build_key_history(read_entries(spark, source), corrections)
    state = F.struct("present", "lookup_value")
    periods = (
        Timeline.of(states, ["lookup_key"], ["changed_at"], like=corrections)
        .scan(state_before=previous_non_null(state))
        .where(~state.eqNullSafe(F.col("state_before")))
        .scan(
            version_no=running_count(F.col("present")),
            valid_to=next_non_null("changed_at"),
        )
        .where("present")
    )
    history = periods.rows.selectExpr(
        "lookup_key",
        "int(version_no) AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        "lookup_value",
    )
    return Output(spark, output).save("lookup_history", history)


def lookup_miss_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report unresolved lookup ids, with the count and revenue of the paid lines that fall back to defaults.

    Returns one row per dimension and id whose key is absent or has an empty value; a missing id is listed as ``""``.
    Each sub-order is counted once, using its first payment, but may miss in several dimensions. Sort by revenue to
    prioritize lookup fixes.
    """
    payments = read_payments(spark, source, settings, LINE_FEED)
    item_totals = (
        first_per(payments, ["sub_order_id"], CHANGE_ORDER)
        .groupBy("barcode", "item_id")
        .agg(F.count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    )

    lookups = load_current_lookups(spark, source, settings)
    join_keys = {"buyer": "barcode", "category": "item_id", "brand": "item_id"}
    item_totals = lookups.attach(item_totals, **join_keys).withColumn(
        "buyer", or_default("buyer_value")
    )
    item_totals = lookups.attach(item_totals, department="buyer")
    lookup_results = [
        F.struct(F.lit(name), or_default(id_column, ""), is_empty(f"{name}_value"))
        for name, id_column in (join_keys | {"department": "buyer"}).items()
    ]
    return (
        item_totals.select(
            "lines",
            "revenue",
            F.inline(F.array(*lookup_results)).alias(
                "dimension", "lookup_id", "missed"
            ),
        )
        .where("missed")
        .groupBy("dimension", "lookup_id")
        .agg(
            F.sum("lines").alias("missed_lines"),
            sum_money("revenue").alias("missed_revenue"),
        )
    )
