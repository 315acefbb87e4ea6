"""Kafka sink. Requires the ``spark-sql-kafka`` package on the cluster."""

from pyspark.sql import DataFrame

from tillstream.settings import Settings, parse_key_value_options
from tillstream.sources import kafka

MAX_REQUEST_BYTES = 10 * 1024 * 1024


def writer_options(topic: str, settings: Settings) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": settings.kafka_servers,
        "kafka.max.request.size": str(MAX_REQUEST_BYTES),
        "topic": topic,
        **parse_key_value_options(settings.kafka_options),
    }


def publish(messages: DataFrame, topic: str, settings: Settings) -> None:
    """Publish the ``value`` column with at-least-once delivery. The ``key`` and ``partition`` columns are optional."""
    messages.write.format(kafka.FORMAT).options(**writer_options(topic, settings)).mode(
        "append"
    ).save()
