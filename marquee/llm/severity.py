"""Severity of toxic language by cumulative-link ordinal regression.

Grades run from 0, clean, upwards. A document's words give one number, and
ordered thresholds on it give the probability of each grade or a higher one:
P(grade > k) = 1 / (1 + exp(threshold_k - score)). All thresholds share the
word weights, so a grade with few examples learns from the others. The result
is the expected grade.

Features are words and their beginnings, so forms of an insult that the model never saw
count too. The score adds, for each known feature, its weight times 1 + ln of its count, so
a few insults count in a long text as well. Known are the features that occur in several toxic
texts and whose share among them differs from that among clean ones by far more than chance; wrong labels
thus teach nothing. Tasks find them in bounded samples of toxic and of clean texts. The model is
fitted on the driver, which gets the counts of known features only; prediction reads every word of
every text and keeps one Arrow batch in memory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.byte_pair import Remembered
from marquee.llm.storage import in_slices, saved

# Labelled texts to learn from, at most twice as many each.
TOXIC_SAMPLE, CLEAN_SAMPLE = 4000, 8000
BEGINNINGS = (3, 5, 7)  # letters
LEAST_TOXIC = 5  # toxic texts that a known feature occurs in
DISTINCT = 6.0  # standard errors between its shares
STEPS = 200
REMEMBERED = 200_000  # words whose known features a task keeps at hand
CHANCE = 0.15
MARKER_RATE = 8.0  # how much more often a marker occurs in toxic texts
GRADES_OF_TOXIC = 3
NOTHING_KNOWN = ""  # the only feature of texts without a known one
WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


def features(word: str) -> list[str]:
    """The word and its beginnings, marked by a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def feature_counts(words: Counter[str]) -> Counter[str]:
    found: Counter[str] = Counter()
    for word, times in words.items():
        for feature in features(word):
            found[feature] += times
    return found


def telling_features(texts: DataFrame) -> set[str]:
    """The features that tell toxic texts from clean ones beyond chance, of
    texts (toxic 0 or 1, features)."""
    sizes = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).first()
    n_toxic, n_clean = sizes.toxic or 0, sizes.texts - (sizes.toxic or 0)
    if not n_toxic or not n_clean:
        return set()
    share = (F.col("in_toxic") + F.col("in_clean")) / sizes.texts
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    return {r.feature for r in texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
            .where((F.col("in_toxic") >= LEAST_TOXIC)
                   & (F.abs(F.col("in_toxic") / n_toxic - F.col("in_clean") / n_clean) > DISTINCT * error))
            .select("feature").collect()}


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def known_features(self, word: str) -> list[str]:
        return [f for f in features(word) if f in self.weights]

    def expected(self, counts: Counter[str], known_features: Callable[[str], list[str]] | None = None) -> float:
        """The expected grade of a text with these word counts; 0 without words."""
        if not counts:
            return 0.0
        known: Counter[str] = Counter()
        for word, features_of_word in zip(counts, map(known_features or self.known_features, counts), strict=True):
            for feature in features_of_word:
                known[feature] += counts[word]
        if not known:
            known[NOTHING_KNOWN] = 1
        score = sum(self.weights.get(f, 0) * (1 + math.log(times)) for f, times in known.items())
        return float((1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))).sum())


def fit(texts: list[tuple[int, Counter[str]]], toxic_weight: float = 1.0) -> SeverityModel:
    """A model from (grade, feature counts), by gradient steps on the likelihood. ``toxic_weight``
    is how many texts each one above grade 0 stands for, if a clean one stands for one."""
    number = {f: i for i, f in enumerate(sorted({f for _, counts in texts for f in counts}))}
    top = max((grade for grade, _ in texts), default=0)
    if not number or not top:
        return SeverityModel({}, np.full(max(top, 1), 50.0))
    grade = np.array([g for g, _ in texts])
    stands_for = np.where(grade > 0, toxic_weight, 1.0)
    stands_for = (stands_for / stands_for.mean())[:, None]
    owner, word, value = [], [], []
    for i, (_, counts) in enumerate(texts):
        for f, times in counts.items():
            owner.append(i)
            word.append(number[f])
            value.append(1 + math.log(times))
    owner, word, value = np.array(owner), np.array(word), np.array(value)
    weights, squares = np.zeros(len(number)), np.full(len(number), 1e-8)
    above = (grade[:, None] > np.arange(top)).astype(float)
    share = np.clip((above * stands_for).mean(axis=0), 1e-4, 1 - 1e-4)
    thresholds, threshold_squares = -np.log(share / (1 - share)), np.full(top, 1e-8)
    chance = CHANCE * len(texts) ** 0.5  # features with less evidence get no weight
    for _ in range(STEPS):
        score = np.bincount(owner, value * weights[word], len(texts))
        error = stands_for * (above - 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))))
        slope = np.bincount(word, value * error.sum(axis=1)[owner], len(number))
        squares += slope ** 2
        rate = 0.3 / np.sqrt(squares)
        weights += rate * slope
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - rate * chance)
        slope = -error.sum(axis=0)
        threshold_squares += slope ** 2
        thresholds = np.maximum.accumulate(thresholds + 0.3 * slope / np.sqrt(threshold_squares))
    return SeverityModel({f: w for f, w in zip(number, weights.tolist(), strict=True) if w}, thresholds)


def graded(texts: list[tuple[bool, int, Counter[str]]]) -> list[tuple[int, Counter[str]]]:
    """Grades and known features of texts that are only labelled toxic or not.
    Each comes with the number of all its features and the counts of the known ones.

    Markers are known features that occur much more often in toxic texts than in others. Toxic
    texts are ranked by their share of markers and dealt into grades of
    equal size; clean ones have grade 0.
    """
    sides = [Counter(f for toxic, _, counts in texts if toxic == side for f in counts) for side in (False, True)]
    sizes = [sum(toxic == side for toxic, _, _ in texts) + 1 for side in (False, True)]
    markers = {f for f, n in sides[1].items()
               if (n + 0.5) / sizes[1] >= MARKER_RATE * (sides[0][f] + 0.5) / sizes[0]}
    shares = [sum(counts[f] for f in markers & counts.keys()) / max(1, total) for toxic, total, counts in texts if toxic]
    cuts = np.quantile(shares, np.arange(1, GRADES_OF_TOXIC) / GRADES_OF_TOXIC) if shares else []
    rank = iter(1 + np.searchsorted(cuts, shares, side="left"))
    return [(int(next(rank)) if toxic else 0, counts or Counter({NOTHING_KNOWN: 1})) for toxic, _, counts in texts]


def trained(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
            toxic: str = "toxic", samples: tuple[int, int] = (TOXIC_SAMPLE, CLEAN_SAMPLE)) -> SeverityModel:
    """A model from documents with labels (id, toxic 0 or 1).

    It learns from about as many toxic and clean documents as ``samples`` says,
    chosen by a hash of the id, and never more than twice as many; the thresholds
    are fitted to the true shares of both. Copies of a text count once; null labels and texts don't take part.
    """
    labelled = labels.select(F.col(id_column).alias("id"), (F.col(toxic) > 0).cast("int").alias("toxic")).dropna()
    sizes = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rates = {side: min(1.0, most / max(1, sizes.get(side, 0))) for side, most in zip((1, 0), samples, strict=True)}
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    sides = [labelled.where((F.col("toxic") == side) & (drawn < rates[side] * (1 << 20))).limit(2 * most)
             for side, most in zip((1, 0), samples, strict=True)]
    chosen = sides[0].unionByName(sides[1])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).dropna().join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts = [feature_counts(word_counts(t.as_py())) for t in batch["text"]]
            yield pa.record_batch([batch["toxic"], pa.array([list(c) for c in counts], pa.list_(pa.string())),
                                   pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))],
                                  ["toxic", "features", "counts"])

    counted = saved(texts.select("toxic", "text").dropDuplicates(["text"]).mapInArrow(
        count, "toxic int, features array<string>, counts array<int>").where(F.size("features") > 0), "severity-sample")
    known = telling_features(counted)

    def keep_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [(sum(c), [(f, n) for f, n in zip(fs, c, strict=True) if f in known])
                    for fs, c in zip(batch["features"].to_pylist(), batch["counts"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["toxic"], pa.array([total for total, _ in rows], pa.int64()),
                                   pa.array([[f for f, _ in found] for _, found in rows], pa.list_(pa.string())),
                                   pa.array([[n for _, n in found] for _, found in rows], pa.list_(pa.int32()))],
                                  ["toxic", "total", "features", "counts"])

    rows = counted.mapInArrow(keep_known, "toxic int, total long, features array<string>, counts array<int>").collect()
    return fit(graded([(r.toxic > 0, r.total, Counter(dict(zip(r.features, r.counts, strict=True)))) for r in rows]),
               rates[0] / rates[1])


def rated(docs: DataFrame, model: SeverityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``severity``, ``toxic``) of every row: the expected grade, and
    whether it is nearer to a toxic grade than to clean. Null texts and texts
    without words have severity 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        known = Remembered(model.known_features, REMEMBERED).__getitem__
        for texts in in_slices(batches):
            yield pa.array([model.expected(word_counts(t.as_py()), known) for t in texts], pa.float64())

    return (docs.select(F.col(id_column), rate(F.col(text)).alias("severity"))
            .withColumn("toxic", F.col("severity") >= 0.5))
