"""From raw documents to training sequences, one stage after the other.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet to the session's checkpoint folder and reads it
again, so a stage never repeats the work of another. On a cluster that folder must
be set, as all executors read it.

Documents may lack any value and have more columns. A text that is null or has no
letter goes in the first stage. Repeated rows count as near-duplicates, so one of them
stays. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mergeset.llm import bpe, language, near_duplicates, packing, quality
from mergeset.llm.jobs import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are mostly in one of the languages learned from these documents."""
    return language.keep_known_language(docs, language.train(docs))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return quality.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, packed into training sequences."""
    return packing.pack(docs, bpe.vocabulary())


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("distinct_texts", distinct_texts),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (stage, function) in enumerate(STAGES):
        path = f"{target}/{number}-{stage}"
        function(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
