"""Record sources: topic landings and live Kafka topics as string records.

Every job works on the column layout of Spark's Kafka source, so a landed
table and a live topic are interchangeable:
``topic, partition, offset, timestamp, key, value``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.parsing import decode_utf8

# Identity of a record: rows equal in these columns are copies of one record.
RECORD_ID = ["topic", "partition", "offset"]
# Records of 2**12 consecutive offsets stay together when copies are looked for.
OFFSET_RUN_BITS = 12

# String records, as the jobs consume them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Binary records, exactly as a Kafka source yields them.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A landed table of string records, read with the fixed record schema."""
    return spark.read.format(fmt).schema(RECORD_SCHEMA).load(path)


def read_wire(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A binary landing in the Kafka source layout, read with its fixed schema."""
    return spark.read.format(fmt).schema(WIRE_SCHEMA).load(path)


def stream_records(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType = RECORD_SCHEMA,
) -> DataFrame:
    """A landing folder read as a record stream, with a fixed schema.

    New files become new micro-batches; ``max_files_per_trigger`` bounds the
    size of each one.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The stream source watches folders; a table stored as one file is named by
    a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Live topics as string records, from the earliest offset if none is saved.

    Needs the spark-sql-kafka connector on the classpath.
    """
    src = spark.readStream if streaming else spark.read
    reader = (
        src.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_records(reader.load())


def subscribe(df: DataFrame, topics: Iterable[str] | str) -> DataFrame:
    """Keep the records of the listed topics (pushed down to the file scan)."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    return df.where(F.col("topic").isin(topics))


def decode_records(df: DataFrame, *more: str) -> DataFrame:
    """Binary Kafka-layout records to string records, with the further columns ``more``."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        *more,
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: copies (equal topic, partition, offset) count once.

    Copies of a record are equal in every column, so whole rows are compared.
    Records are shuffled once, by short runs of offsets, which pack well, and sorted
    by offset. A hash aggregate would first look for copies within each file; they are
    few, so that only fills the memory of a task that reads a large file.
    """
    runs = df.withColumn("_run", F.shiftright("offset", OFFSET_RUN_BITS))
    same = Window.partitionBy("offset", *(c for c in runs.columns if c != "offset")).orderBy("offset")
    place = runs.repartition("topic", "partition", "_run").withColumn("_copy", F.row_number().over(same))
    return place.where(F.col("_copy") == 1).drop("_copy", "_run")


def gathered_records(df: DataFrame, group: Sequence[str], order: Sequence[str] = ("offset",)) -> DataFrame:
    """One row per record, shuffled by ``group`` and sorted by it first, then by ``order``.

    Copies of a record are equal in every column, so they meet in their group
    and need no shuffle of their own. ``group`` must follow from the record's columns.
    """
    first = [*group, *order]
    same = Window.partitionBy(*first, *(c for c in df.columns if c not in first)).orderBy(order[0])
    return df.repartition(*group).withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") == 1).drop("_copy")


def topic_scan(wire: DataFrame, topics: Iterable[str] | str) -> DataFrame:
    """Subscribed topics of a binary landing as distinct string records."""
    return distinct_records(decode_records(subscribe(wire, topics)))
