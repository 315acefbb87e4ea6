"""Spark session set-up."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that requires an extra shuffle.
SKEW_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_session(name: str) -> SparkSession:
    """Create a Spark session for the CLI. The master and resources are configured by ``spark-submit``."""
    spark = SparkSession.builder.appName(f"tillstream {name}").getOrCreate()
    for option, value in filter_unset_options(spark, SKEW_OPTIONS).items():
        spark.conf.set(option, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def filter_unset_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the options that are not already set on the session."""
    return {
        name: value
        for name, value in options.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
