"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before kept.
:func:`run` stores every stage's result as Parquet in the shared folder and reads it again
for the next, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.decontamination import remove_contaminated
from scorewright.llm.packing import pack_documents
from scorewright.llm.personal_data import mask_personal_data
from scorewright.llm.quality import keep_good_documents
from scorewright.llm.simhash import drop_near_duplicates
from scorewright.llm.tables import read_table, stored
from scorewright.llm.tokens import tokenizer_json


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a twentieth or more of their words with the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the result places every kept document in a sequence."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
