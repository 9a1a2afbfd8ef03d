"""From raw documents to packed training sequences.

Bad documents go first, then near copies, then personal data; what is left is mixed to the
target weights of its sources and packed into sequences. Every stage takes the documents that
the one before it kept and returns a DataFrame; all but the last return the columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import mixing, near_text, packing, privacy, quality
from tessera.llm.common import documents
from tessera.session import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_text.one_of_each(docs)


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take personal data out of the texts."""
    return privacy.sanitise(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token ids with their places in sequences, ready for training."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack(packing.pieces(docs, vocabulary, with_ids=True))


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("private_data", private_documents),
    ("source_mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents in ``folder``, storing what each of them returns."""
    target = f"{checkpoint_root(spark)}/tessera/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
