"""The log of commands sent to the key-value store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import add_seconds
from tillstream.sources.tables import SCHEMAS

COMMAND_LOG = "store_commands"
COMMAND_ORDER = ("issued_at", "seq")

# Required arguments for each operation. Every operation also requires a store_key.
ARGUMENTS = {
    "set": ("text_value",),
    "setnx": ("text_value",),
    "setxx": ("text_value",),
    "get": (),
    "del": (),
    "incr": ("amount",),
    "sadd": ("member_key",),
    "srem": ("member_key",),
    "pfadd": ("member_key",),
    "hset": ("member_key", "text_value"),
    "hget": ("member_key",),
    "hdel": ("member_key",),
    "hincr": ("member_key", "amount"),
    "zadd": ("member_key", "amount"),
    "zincr": ("member_key", "amount"),
}


def filter_valid_commands(log: DataFrame, *ops: str) -> DataFrame:
    """Return the commands matching ``ops`` that have all their required arguments. Duplicates are not removed.

    Arguments an operation does not take are set to null, and the column is dropped if none of ``ops`` takes it.
    ``deadline`` is the inclusive end of the TTL that the command sets on its key, or null if it sets none.
    """
    op = F.col("op")
    is_valid = F.isnotnull("store_key") & op.isin(*ops)
    argument_columns = []
    for argument in ("member_key", "text_value", "amount"):
        if ops_with_argument := [name for name in ops if argument in ARGUMENTS[name]]:
            is_valid &= ~op.isin(ops_with_argument) | F.isnotnull(argument)
            argument_columns.append(
                F.when(op.isin(ops_with_argument), F.col(argument)).alias(argument)
            )
    deadline = add_seconds("issued_at", F.col("ttl_seconds")).alias("deadline")
    return log.where(is_valid).select(
        "store_key", *COMMAND_ORDER, "op", *argument_columns, deadline
    )


def read_commands(
    spark: SparkSession, source: str, *ops: str, log: str = COMMAND_LOG
) -> DataFrame:
    return filter_valid_commands(
        spark.read.schema(SCHEMAS[COMMAND_LOG]).parquet(f"{source}/{log}.parquet"), *ops
    )
