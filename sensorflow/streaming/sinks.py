"""Sinks for the messages of a micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


class KafkaSink:
    """Publishes each batch's ``topic, key, value`` messages to Kafka.

    Kafka keeps what a failed batch had sent, so a repeated batch may send a
    message again. Needs the spark-sql-kafka connector on the classpath.

    Kafka keeps the order of messages within a partition only. With
    ``same_partitions`` an alert goes to the partition number that its reading came
    from, which keeps alerts in order; the output topic needs as many partitions.
    """

    def __init__(self, bootstrap_servers: str, same_partitions: bool = False):
        self.bootstrap_servers = bootstrap_servers
        self.same_partitions = same_partitions

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        if not self.same_partitions:
            messages = messages.drop("partition")
        messages.write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers).save()
