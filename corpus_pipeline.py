"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, with the same columns;
the last returns the pieces of sequences. Stages are written as Parquet, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.decontamination import find_benchmark_passages
from sensorflow.llm.ngram_join import similar_documents
from sensorflow.llm.packing import load_encoding, pack
from sensorflow.llm.quality import grade_column, graded, train
from sensorflow.llm.queries import SELECT_FROM, table, vocabulary
from sensorflow.llm.suffixes import remove_repeated_bytes
from sensorflow.session import run_folder


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are probably sound and clean."""
    model = train(docs, graded(table(spark, sf_dir, "labels")))
    return docs.where(grade_column(model)["p_2"] >= SELECT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class; rows without an id stay."""
    later = similar_documents(docs).where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the 50-byte strings of earlier documents out of the texts; a document may end up empty.

    Rows that share an id take their other columns from one of them.
    """
    cut = remove_repeated_bytes(docs, keep_text=True).select(F.col("doc_id").alias("id"), F.col("kept_text").alias("text"))
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    rest = docs.groupBy("doc_id").agg(F.first(F.struct(F.lit(0).alias("_"), *others)).alias("rest"))
    joined = cut.join(rest, F.col("id").eqNullSafe(F.col("doc_id")))
    columns = {c: F.col("rest")[c] for c in others} | {"n_chars": F.length("text").cast("bigint")}
    return joined.select(*(columns.get(c, F.col(c)).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage; rows without an id stay only if no such row holds one."""
    found = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark")).where("contaminated")
    found = found.select(F.col("doc_id").alias("id")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack(docs, load_encoding(vocabulary("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
