"""Secrets in texts: broad candidates, and a random forest that removes false
positives.

A candidate is a run of 12 or more characters as keys, passwords and tokens have
them, with a digit in it, or any value assigned to a password, secret or token.
Many are something else: numbers, addresses, names of files, words of a sentence. The forest judges by what holds for formats it has never seen: length,
how often the kind of character changes, how much of it dictionary words cover,
whether its path speaks of tests, and the words before and after it.

It learns from labelled findings. Where nobody has labelled any, those of known
formats serve: issuers' key prefixes and assignments to a password or token are
secrets, addresses, dates, plain numbers and placeholders aren't.

Only Spark's own functions and its machine learning library are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

CHARACTERS = r"A-Za-z0-9+/_@.:=-"
# An assigned value can have these too. White space, quotes, brackets and the
# signs that separate values end it.
ASSIGNED_CHARACTERS = r"!$%^*#~?|\\" + CHARACTERS
NEARBY = 32  # characters looked at before and after a candidate
ASSIGNED_NAME = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key)[A-Za-z0-9_-]{0,24}"
# The name and its value in one run, and a value after a space or quote.
ASSIGNED_WITHIN = rf"(?=[A-Za-z0-9+/_@.-]*+[=:])(?=[{CHARACTERS}]*?{ASSIGNED_NAME}+[=:]{{1,2}}+[{ASSIGNED_CHARACTERS}])"
ASSIGNED_BEFORE = (rf"(?=[{ASSIGNED_CHARACTERS}])(?<=[\s\"'>])(?<=[=:]>?\s{{0,16}}[\"']?)"
                   rf"(?<={ASSIGNED_NAME}[\"']?\s{{0,16}}[=:]{{1,2}}>?\s{{0,16}}[\"']?)")
ASSIGNED = rf"(?:{ASSIGNED_BEFORE}|{ASSIGNED_WITHIN})"
LONG_RUN = rf"(?=[{CHARACTERS}]{{12}})(?=[{CHARACTERS}]*?[0-9])"
# Groups: what stands before a candidate, the candidate, what stands after it.
# Cheap conditions come first, so that most places in a text fail at once.
CANDIDATE = (rf"(?s)(?<![{CHARACTERS}])(?:{LONG_RUN}|{ASSIGNED})(?<=(\A.{{0,{NEARBY - 1}}}|.{{{NEARBY}}}))"
             rf"({ASSIGNED}[{ASSIGNED_CHARACTERS}]++|[{CHARACTERS}]++)(?=(.{{0,{NEARBY}}}))")

# Words next to a value that call it secret, or call it an example.
SECRET_WORDS = r"(?i)secret|token|passw|pwd|api.?key|auth|credential|private|bearer"
EXAMPLE_WORDS = r"(?i)example|sample|dummy|fake|placeholder|changeme|xxxx|test|mock|fixture"
KNOWN_SECRET = r"\A(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})\z"
KNOWN_OTHER = (r"\A(?:[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+|[0-9]{1,3}(?:[.][0-9]{1,3}){3}(?::[0-9]+)?|[0-9+/.:=_-]+"
               r"|(?:https?:)?//.*|[A-Za-z]+[0-9]{1,4})\z")

DICTIONARY = 400
TRAINING_FINDINGS = 20_000
FEATURES = ["length", "changes", "covered", "test_path", "secret_word", "example_word", "digits"]
# A random key that is called secret, and a word with a number: one finding of
# each label (the last figure) that every forest starts from.
PRIOR_FINDINGS = [(32.0, 0.5, 0.0, 0.0, 1.0, 0.0, 0.3, 1.0), (12.0, 0.1, 0.6, 0.0, 0.0, 0.0, 0.2, 0.0)]


def candidates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(id, path, place, value, before, after): every candidate of every text,
    numbered in order, with the characters around it."""
    def group(number: int) -> Column:
        return F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(number))

    found = docs.select(F.col(id_column).alias("id"), F.col(path).cast("string").alias("path"),
                        F.col(text).alias("text")).where(F.col("text").rlike(f"[0-9]|{ASSIGNED_NAME}"))
    return found.select("id", "path", F.posexplode(F.arrays_zip(
        group(1).alias("before"), group(2).alias("value"), group(3).alias("after")))).select(
            "id", "path", F.col("pos").alias("place"), "col.value", "col.before", "col.after")


def frequent_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY) -> list[str]:
    """The most frequent words of four or more letters, for the dictionary."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[\x20\x09-\x0D]+")).alias("word"))
    counts = words.where(F.length("word").between(4, 20)).groupBy("word").count()
    return [r.word for r in counts.where(F.col("word").rlike(r"\A\p{L}+\z"))
            .orderBy(F.desc("count"), "word").limit(size).collect()]


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the forest's features."""
    value = F.regexp_replace("value", r"\A[A-Za-z_]+[=:]", "")
    words = "|".join(sorted(dictionary, key=len, reverse=True)) or r"\b\B"
    size = F.greatest(F.length(value), F.lit(1))
    changes = F.regexp_count(value, F.lit(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|[+/_@.:=-]"))
    near = F.concat_ws(" ", "before", F.regexp_extract("value", r"\A[A-Za-z_]+[=:]", 0), "after")
    return found.select(
        "*", size.cast("double").alias("length"), (changes / size).alias("changes"),
        (1 - F.length(F.regexp_replace(F.lower(value), words, "")) / size).alias("covered"),
        F.coalesce(F.col("path").rlike(EXAMPLE_WORDS), F.lit(False)).cast("double").alias("test_path"),
        near.rlike(SECRET_WORDS).cast("double").alias("secret_word"),
        F.concat_ws(" ", near, "value").rlike(EXAMPLE_WORDS).cast("double").alias("example_word"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digits"))


def labelled_by_format(found: DataFrame) -> DataFrame:
    """The candidates of known formats, with ``label`` 1 for secrets."""
    def assigned(value: str) -> Column:
        return F.concat("before", "value").rlike(rf"{ASSIGNED_NAME}[\"']?\s*[=:]{{1,2}}>?\s*[\"']?{value}\z")

    # Without digits and such signs, an assigned value may be a name in a program.
    password = assigned(r"[^\s]{12,}") & F.col("value").rlike("[0-9!$%^*#~?]") & ~F.col("value").rlike(EXAMPLE_WORDS)
    other = F.col("value").rlike(KNOWN_OTHER) & ~assigned(r"[^\s]+") | assigned("[A-Za-z]{1,3}")
    label = F.when(F.col("value").rlike(KNOWN_SECRET) | password, 1.0).when(other, 0.0)
    return found.withColumn("label", label).where("label IS NOT NULL")


def trained(findings: DataFrame, most: int = TRAINING_FINDINGS) -> RandomForestClassificationModel:
    """A forest from described findings with a ``label``.

    It learns from about half of ``most`` findings of each label, chosen by a
    hash over all of them, and weighs them by the labels' true shares. The two
    ``PRIOR_FINDINGS`` join them, so that findings of one label, or none, give a
    forest too."""
    labelled = saved(findings.select(*FEATURES, "label", F.xxhash64(*findings.columns).alias("hash")), "labelled-findings")
    share = F.lit(1.0)
    for label, size in labelled.groupBy("label").count().collect():
        share = F.when(F.col("label") == label, min(1.0, most / 2 / size)).otherwise(share)
    sample = labelled.withColumn("weight", 1 / share).where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20))
    prior = findings.sparkSession.createDataFrame(PRIOR_FINDINGS, ", ".join(f"{c} double" for c in [*FEATURES, "label"]))
    sample = sample.drop("hash").unionByName(prior.withColumn("weight", F.lit(1.0)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=1, weightCol="weight").fit(vectors)


def judged(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Described candidates with ``probability`` and ``secret``."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
    return (model.transform(vectors).drop("features", "rawPrediction", "prediction")
            .withColumn("probability", vector_to_array("probability")[1])
            .withColumn("secret", F.col("probability") >= 0.5))


def scanned(docs: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id", text: str = "text",
            path: str = "source") -> DataFrame:
    """Every candidate of ``docs`` with its verdict: (id, ``place`` in the
    text's order, ``masked`` value, ``value_sha256``, ``probability``,
    ``secret``). Masked values show a quarter of their characters, four at most.

    ``labelled`` has findings (value, before, after, path, label); by default
    those of ``docs`` in known formats serve. Null and empty texts have no
    candidates, a null path speaks of nothing, and repeated rows are repeated.
    """
    dictionary = frequent_words(docs, text)
    found = saved(described(candidates(docs, id_column, text, path), dictionary), "candidates")
    teaching = labelled_by_format(found) if labelled is None else described(labelled, dictionary)
    shown = F.least(F.lit(4), F.floor(F.length("value") / 4)).cast("int")
    return judged(found, trained(teaching)).select(
        F.col("id").alias(id_column), "place", F.concat(F.left("value", shown), F.lit("...")).alias("masked"),
        F.sha2("value", 256).alias("value_sha256"), "probability", "secret")
