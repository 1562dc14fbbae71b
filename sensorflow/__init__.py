"""sensorflow: sensor-topic analytics on Spark.

Cleans raw key/value records landed from sensor topics (or read live from
Kafka), computes per-key averages over hopping event-time windows with a
minimum sample count and an exact no-grace lateness rule, and raises yes/no
alerts when a CO2 series crosses a threshold. Every operator is a
``DataFrame -> DataFrame`` function that works on batch tables; the
``streaming`` package runs the same jobs as Structured Streaming queries.
"""

from sensorflow.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
