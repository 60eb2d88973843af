"""Exact copies, found by recipes of content-defined chunks.

A text is cut where its own content says so, so the same passage gives the
same chunks wherever it stands. A chunk's 64-bit hash is checked against the SHA-256 of every
chunk that has it. A hash that stands for one content only is a verified
identifier; where two contents share a hash, their SHA-256 tells them apart. Documents are then
compared by their ordered lists of identifiers, eight bytes a chunk, and the
texts themselves don't move again.

Only Spark's own functions are used. Groupings combine before the shuffle, so
a chunk or a text that a third of all documents share costs one row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

# At least 256 characters, then up to the first space between a letter of the
# first and one of the second set, or 2,048 characters, or the end.
CHUNK = r"(?s).{256,2047}?(?:[aegikmoqsuwy] (?=[aceikmoqsuwyàéêöü])|\z)|.{1,2048}"


def one_spaced(text: Column) -> Column:
    """The text with each run of white space (space, tab, line feed, vertical
    tab, form feed, carriage return) as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_hashes(texts: DataFrame, text: str) -> list[int]:
    """Chunk hashes that stand for more than one content. A million million
    distinct chunks have about 27,000 of them, so the driver can hold them."""
    digests = F.transform(chunks(F.col(text)), lambda c: F.struct(
        F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("content")))
    contents = texts.select(F.inline(digests)).distinct()
    several = contents.groupBy("hash").agg(F.count("*").alias("contents")).where("contents > 1")
    return [row.hash for row in several.collect()]


def recipe(text: Column, ambiguous: list[int]) -> Column:
    """The ordered identifiers of the text's chunks, equal for two texts if
    and only if the texts are."""
    def identifier(chunk: Column) -> Column:
        return F.struct(F.xxhash64(chunk).alias("hash"), F.sha2(chunk, 256).alias("content"))

    if not ambiguous:
        return F.transform(chunks(text), lambda c: F.xxhash64(c))
    return F.transform(chunks(text), lambda c: F.when(F.xxhash64(c).isin(ambiguous), identifier(c))
                       .otherwise(F.struct(F.xxhash64(c).alias("hash"), F.lit("").alias("content"))))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Which rows of ``docs`` hold the same text apart from white space.

    Returns one row per input row: the id, ``keep_id`` (the smallest id with
    this text), ``group_size``, ``kept`` (whether the row has that id) and
    ``text_sha256`` of the text with single spaces. A null text counts as
    empty, and all empty texts are copies of each other. Rows that repeat an
    id and its text have the same result. A row with a null id stays
    only if none of its copies has an id.
    """
    texts = docs.select(F.col(id_column).alias("id"), one_spaced(F.col(text)).alias("text"))
    found = saved(texts.select("id", F.sha2("text", 256).alias("text_sha256"),
                               recipe(F.col("text"), ambiguous_hashes(texts, "text")).alias("recipe")),
                  "recipes")
    groups = (found.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return (found.join(groups, "recipe", "left")
            .select(F.col("id").alias(id_column),
                    F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("keep_id", "id").eqNullSafe(F.col("id")).alias("kept"),
                    "text_sha256"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns
    unchanged. An id alone doesn't tell a row: null ids and repeated ones have
    several texts, so the text's hash decides with it. Of rows that repeat
    the id and the text that ``copy_groups`` keeps, any one stays."""
    found = saved(copy_groups(docs, id_column, text).select(
        F.col(id_column).alias("found_id"), F.col("text_sha256").alias("found_text"), "kept"), "copies")

    def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        same_text = F.sha2(one_spaced(rows[text]), 256) == keys["found_text"]
        return rows.join(keys, rows[id_column].eqNullSafe(keys["found_id"]) & same_text, how)

    stay = among(docs, found.where("NOT kept").select("found_id", "found_text").distinct(), "left_anti")
    repeated = (found.where("kept").groupBy("found_id", "found_text").agg(F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    if repeated.isEmpty():
        return stay
    digest = "_digest"
    one_each = (among(stay, repeated, "left_semi").withColumn(digest, F.sha2(one_spaced(F.col(text)), 256))
                .dropDuplicates([id_column, digest]).drop(digest))
    return among(stay, repeated, "left_anti").unionByName(one_each)
