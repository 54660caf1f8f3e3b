"""Kafka sink for ``(topic, value)`` messages. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame

TOPIC_PREFIX = "shop_"


def write_topics(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write messages with at-least-once delivery, keyed by ``record_key`` so duplicates share a partition."""
    records = messages.selectExpr("topic", "record_key AS key", "value")
    records.write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
