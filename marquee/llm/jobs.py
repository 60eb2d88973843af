"""The operators of this package applied to the tables of a corpus folder.

Each job takes the session and the folder that holds ``documents.parquet`` and
``pages.parquet``, and returns one row for each row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    byte_pair,
    chunk_recipes,
    content_region,
    near_copies,
    secret_findings,
    severity,
    source_mixing,
    token_alignment,
    token_files,
    url_decisions,
    weighted_fingerprint,
    word_language,
)
from marquee.session import new_run_dir
from marquee.sources.tables import read_table

# Host, path and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def rank_file() -> bytes:
    """The 50,000-token byte vocabulary of the folder TOKENIZER_DIR."""
    return byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenizer_file(name: str) -> bytes:
    """Content of a file of the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out(id_column: str = "doc_id") -> Column:
    """One document in five, never used for training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes."""
    return byte_pair.token_digests(read_table(spark, base, "documents"), rank_file())


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of near copies of every document."""
    return near_copies.similar_sets(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the
    held-out ones."""
    docs = read_table(spark, base, "documents")
    model = word_language.trained(docs.where(~held_out()))
    found = word_language.predicted(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of equal texts of every document."""
    return chunk_recipes.copy_groups(read_table(spark, base, "documents"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents repeated to tempered source weights, in random order."""
    return source_mixing.mixed(read_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the rules or by what
    its canonical links, redirects and variants lead to."""
    pages = read_table(spark, base, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_decisions.decided(pages, rules, url_decisions.declared_links(pages))


def document_severity(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity of every document's language, by a model that has not
    seen the held-out ones."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(~held_out())
    return severity.rated(docs, severity.trained(docs, labels))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base, "pages")
    found = content_region.extracted(pages, content_region.learned_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate for a secret in the documents, with its verdict."""
    return secret_findings.scanned(read_table(spark, base, "documents"))


def fingerprint_likeness(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint beside that of its half-replaced text."""
    return weighted_fingerprint.edited_likeness(read_table(spark, base, "documents"))


def token_link_support(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how
    many documents support each overlap."""
    return token_alignment.link_support(read_table(spark, base, "documents"),
                                        tokenizer_file("byte_bpe_50k.json").decode(),
                                        tokenizer_file("piece_bpe_32k.model"))


# Follows the ids of each document.
END_TOKEN = 2


def token_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's ids stand after all documents were written to
    token files, and a checksum of what the files give back."""
    docs = read_table(spark, base, "documents")
    files = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json").decode(),
                                          new_run_dir(spark, "token-files"), END_TOKEN)
    found = token_files.read_token_files(spark, files, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
