"""From raw documents to shuffled token ids.

``STAGES`` lists the steps in order. Each is a function of the session, the
rows its predecessor kept and the corpus folder; ``run`` writes each step's
result to the shared folder before the next one reads it, so a lost executor
repeats a part of one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_pair, chunk_recipes, jobs, near_copies, source_mixing, word_language
from marquee.llm.storage import saved
from marquee.sources.tables import read_table

# The language that a text is in should hold this share of it at least.
LEAST_SHARE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that no language leads in.
    The model learns from the documents' own language labels."""
    found = word_language.tagged(docs, word_language.trained(docs), into="_language")
    known = (F.col("_language.lang_pred") != word_language.UNDETERMINED) & (F.col("_language.score") >= LEAST_SHARE)
    return found.where(known).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return chunk_recipes.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: sets of five-word
    shingles with a similarity of 0.8 or more."""
    return near_copies.without_near_copies(docs, similar_percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents to tempered source weights and shuffles them."""
    return source_mixing.mixed(docs).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's token ids."""
    return byte_pair.encoded(docs, jobs.rank_file())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
