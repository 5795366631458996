"""From raw documents to training sequences.

Each stage works on everything the one before it kept. Documents whose language
cannot be told go first, then repeated texts, then near copies; what is left is
tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.common import stored, table
from marketlens.llm.exact_dedup import drop_exact_duplicates
from marketlens.llm.language import keep_identified
from marketlens.llm.packing import pack_documents
from marketlens.llm.queries import tokenizer_file
from marketlens.llm.similarity_join import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no learned language."""
    return keep_identified(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("ids")


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_repeats),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of a data folder and return the last one's rows."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
