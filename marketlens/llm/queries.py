"""The training-data operators applied to the tables of a data folder.

Each function takes the session and the folder, reads its whole table and
returns a DataFrame. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import archives, bpe, chosen_path, exact_dedup, language, packing, page_text, similarity_join, url_rules, vector_search
from marketlens.llm.common import table
from marketlens.session import fresh_folder

SITE_RULES = (
    url_rules.Rule("net/", "block"),
    url_rules.Rule("example.net/en/", "allow"),
    url_rules.Rule("example.com/de/", "block"),
    url_rules.Rule("org/fr/", "allow"),
)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the one that stays of all documents with an equal text."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return vector_search.nearest_neighbours(table(spark, data_dir, "embeddings"), query_every=50)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, with the record each one got."""
    packages = archives.write_packages(table(spark, data_dir, "pages"), fresh_folder(spark, "archives"))
    return archives.read_records(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Documents packed into sequences of at most 2048 tokens, one row per piece."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    return packing.pack_documents(table(spark, data_dir, "documents"), path).drop("ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the smallest id that links of near-equal texts lead to."""
    return similarity_join.near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.cross_checked_languages(table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules allow or block each page."""
    judged = url_rules.judge_urls(table(spark, data_dir, "pages"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.token_digests(table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(table(spark, data_dir, "pages"))


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, whether it stays when one of each group of near copies does."""
    return chosen_path.near_copies(table(spark, data_dir, "documents"))
