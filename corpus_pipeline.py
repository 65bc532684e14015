"""From crawled documents to packed training sequences, in four stages.

Each stage takes the documents that the one before kept.  ``run`` writes every stage to Parquet in the
cluster's shared storage and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.line_dedup import remove_repeated_passages
from chargeline.llm.packing import pack_documents
from chargeline.llm.quality import fit_quality, keep_good
from chargeline.llm.simhash import keep_one_each
from chargeline.llm.storage import new_folder, read_table
from chargeline.llm.tokenizer import WORD_TOKENIZER, read_tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network does not reject; it learns from the labels in ``sf_dir``.

    Null texts are judged as empty ones.  Repeated rows are judged alike, and an empty table stays empty.
    """
    return keep_good(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has.

    A text that repeats earlier ones throughout becomes empty; of these the next stage keeps one.  Null texts stay null.
    """
    clean = remove_repeated_passages(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, whose SimHashes over three words differ in at most two bits.

    Null texts count as empty, and texts without words are copies of each other.
    """
    return keep_one_each(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences and step groups.  A text without tokens gives its end id."""
    return pack_documents(docs, read_tokenizer(WORD_TOKENIZER), end_id=1)


STAGES = [
    ("quality", good_documents),
    ("repeated_passages", without_repeated_passages),
    ("near_copies", without_near_copies),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, sf_dir, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
