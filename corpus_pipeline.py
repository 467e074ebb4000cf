"""From raw documents to token ids: the stages of a training corpus in order.

Each stage takes the session, the documents that the previous one left and the folder of
the input tables. Its result is written before the next stage reads it, so a lost
executor never costs more than the stage under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.byte_bpe import encode_documents
from quarry.llm.common import stored
from quarry.llm.mixing import mix_documents
from quarry.llm.near_duplicates import keep_one_of_each
from quarry.llm.quality import keep_good_documents
from quarry.llm.secret_scan import mask_documents
from quarry.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules; cutoffs are learned from the labels table."""
    return keep_good_documents(docs, read_table(spark, base, "labels"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of every class of exact and near copies."""
    return keep_one_of_each(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials inside texts; every document stays."""
    return mask_documents(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Use documents as often as their source's share of the training mixture asks for."""
    return mix_documents(docs)


def tokenizing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode every text; returns ``doc_id``, packed token ``ids`` and ``n_tokens``."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
    ("tokenizing", tokenizing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table under ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
