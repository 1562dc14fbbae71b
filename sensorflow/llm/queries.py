"""The corpus jobs over a folder of tables, each as a function of (spark, folder).

Vocabulary files are read from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names; only the driver reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.best_fit import pack_best_fit
from sensorflow.llm.collocations import collocations
from sensorflow.llm.decontamination import find_benchmark_passages
from sensorflow.llm.fingerprints import compare_edited
from sensorflow.llm.ngram_join import similar_documents
from sensorflow.llm.packing import load_encoding, pack
from sensorflow.llm.quality import grade_column, graded, train
from sensorflow.llm.substrings import remove_repeated_windows
from sensorflow.llm.suffixes import remove_repeated_bytes
from sensorflow.llm.token_counts import count_tokens, load_pieces

# A document is selected where a sound and clean text is at least this likely.
SELECT_FROM = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return remove_repeated_bytes(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    encoding = load_encoding(vocabulary("byte_bpe_50k.tiktoken", tokenizers), vocabulary("byte_bpe_50k.json", tokenizers))
    return pack(table(spark, folder, "documents"), encoding)


def best_fit_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of as few sequences of 4096 tokens as possible."""
    with open(vocabulary("word_bpe_49k.json", tokenizers), encoding="utf-8") as f:
        return pack_best_fit(table(spark, folder, "documents"), f.read())


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents worth training on, with their expected grade and the chance of each grade or a better one."""
    docs = table(spark, folder, "documents")
    model = train(docs, graded(table(spark, folder, "labels")))
    grades = docs.select("doc_id", grade_column(model).alias("grade")).select("doc_id", "grade.*")
    return grades.where(F.col("p_2") >= SELECT_FROM)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return similar_documents(table(spark, folder, "documents"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 13-word windows of earlier ones."""
    return remove_repeated_windows(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited form, and how alike they are."""
    return compare_edited(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that a benchmark item also holds."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and unigram tokens of each document."""
    return count_tokens(table(spark, folder, "documents"), load_pieces(vocabulary("piece_bpe_32k.model", tokenizers)))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents"))
