"""Language of texts that may switch languages, by a linear-chain CRF.

Every word gets a language label. What speaks for a label are the word's
affixes, its character n-grams and whether it is among the most frequent words
of a language; what speaks for a pair of neighbouring labels is learned too.
Forward-backward gives each word's probability of each language given the
whole text, and their mean over the words with letters is the text's profile.

Training needs texts with one label each. Their words are spliced into
sequences that switch language now and then, so the transitions are learned
from switches at known places. The model is fitted on the driver, on a bounded
sample of the labelled rows; prediction reads every word of every text.

Texts of similar length run through forward-backward side by side. Memory
holds one Arrow batch and a table of word scores of bounded size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import in_slices

FEATURES = 1 << 16
LEXICON = 300
SAMPLE_TEXTS = 200  # training texts for each language, on average
SAMPLE_WORDS = 150  # consecutive words of each, from a place hashed from the text
SEQUENCE = 40
STEPS = 40
REMEMBERED_WORDS = 250_000
TEXTS = 3000  # whose words are looked up together
CELLS = 200_000  # words, with padding, that run side by side
UNDETERMINED = "und"


def letters_of(token: str) -> str:
    """The token without what surrounds its letters; empty without letters."""
    if token.isalpha():
        return token
    return "".join(c for c in token if c.isalpha())


def word_features(word: str, lexicon: dict[str, list[int]]) -> list[int]:
    """Numbers of the word's affixes, inner n-grams and lexicon entries."""
    framed = f"<{word}>"
    parts = {"^" + word[:2], "^" + word[:4], "$" + word[-1:], "$" + word[-2:], "$" + word[-4:]}
    parts.update([framed[i:i + 3] for i in range(len(word))])
    return [zlib.crc32(p.encode()) % FEATURES for p in parts] + lexicon.get(word, [])


def forward_backward(factors: np.ndarray, lengths: np.ndarray, moves: np.ndarray,
                     with_pairs: bool = False) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """Label probabilities (time, text, label) of every word; with
    ``with_pairs`` also the expected number of each pair of neighbours.

    ``factors`` (time, text, label) are the words' own and ``moves`` (label,
    next label) those of neighbours. What follows a text's end doesn't count.
    """
    result, pairs = np.empty_like(factors), np.zeros_like(moves)
    state = factors[0]
    for t in range(len(factors)):
        state = (state @ moves) * factors[t] if t else state
        state = state / state.sum(axis=1, keepdims=True)
        result[t] = state
    later = np.ones_like(state)
    for t in range(len(factors) - 2, -1, -1):
        inside = (lengths > t + 1)[:, None]
        arriving = factors[t + 1] * later
        if with_pairs:
            both = result[t][:, :, None] * moves * arriving[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            pairs += (both * inside[:, :, None]).sum(axis=0)
        later = np.where(inside, arriving @ moves.T, 1)
        later /= later.sum(axis=1, keepdims=True)
        result[t] *= later
    result /= result.sum(axis=2, keepdims=True)
    return (result, pairs) if with_pairs else result


@dataclass
class Model:
    """``weights`` (feature, language) and ``moves`` (language, next
    language), both in logarithms."""

    languages: list[str]
    lexicon: dict[str, list[int]]
    weights: np.ndarray
    moves: np.ndarray


class Tagger:
    """Applies a model. The factors of words met before stay in a table."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        # Row 0 is for tokens without letters, which favour no language.
        self.rows: dict[str, int] = {}
        self.words: dict[str, int] = {"": 0}
        self.used = 1
        self.table = np.ones((1024, len(self.model.languages)), np.float32)

    def learn(self, tokens: set[str]) -> None:
        """Adds the tokens' factors to the table."""
        features, sizes = [], [0]
        for token in tokens:
            word = letters_of(token)
            row = self.words.get(word)
            if row is None:
                row = self.words[word] = self.used + len(sizes) - 1
                features += word_features(word, self.model.lexicon)
                sizes.append(len(features))
            self.rows[token] = row
        if features:
            sums = np.add.reduceat(self.model.weights[features], sizes[:-1], axis=0)
            while self.used + len(sums) > len(self.table):
                self.table = np.concatenate([self.table, np.ones_like(self.table)])
            self.table[self.used:self.used + len(sums)] = np.exp(
                np.maximum(sums - sums.max(axis=1, keepdims=True), -20))
            self.used += len(sums)

    def profile(self, texts: list[str]) -> np.ndarray:
        """(text, language): the mean probability of each language over the
        words with letters; zeros if there are none."""
        result = np.zeros((len(texts), len(self.model.languages)))
        words: list[np.ndarray] = []
        if len(self.rows) > REMEMBERED_WORDS:
            self.forget()
        for text in texts:
            tokens = text.lower().split()
            try:
                found = [self.rows[t] for t in tokens]
            except KeyError:
                self.learn({t for t in tokens if t not in self.rows})
                found = [self.rows[t] for t in tokens]
            words.append(np.array(found, np.int32))
        order = sorted((i for i, w in enumerate(words) if w.any()), key=lambda i: -len(words[i]))
        moves = np.exp(self.model.moves).astype(np.float32)
        at = 0
        while at < len(order):
            longest = len(words[order[at]])
            side = order[at:at + max(1, CELLS // longest)]
            at += len(side)
            lengths = np.array([len(words[i]) for i in side])
            padded = np.zeros((longest, len(side)), np.int32)
            for column, i in enumerate(side):
                padded[:lengths[column], column] = words[i]
            marginals = forward_backward(self.table[padded], lengths, moves)
            lettered = (padded > 0)[:, :, None]
            result[side] = (marginals * lettered).sum(axis=0) / lettered.sum(axis=0)
        return result


def fit(texts: list[tuple[str, list[str]]], seed: int = 0) -> Model:
    """A model from (language, tokens) pairs, by gradient steps on the log
    likelihood of spliced sequences."""
    languages = sorted({language for language, _ in texts})
    words = [(languages.index(language), [w for w in map(letters_of, tokens) if w])
             for language, tokens in texts]
    lexicon: dict[str, list[int]] = {}
    for i in range(len(languages)):
        counts = Counter(w for language, tokens in words if language == i for w in tokens)
        for word, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:LEXICON]:
            lexicon.setdefault(word, []).append(FEATURES + i)

    shape = (FEATURES + len(languages), len(languages))
    if not any(tokens for _, tokens in words):
        return Model(languages, lexicon, np.zeros(shape, np.float32), np.zeros((len(languages),) * 2))

    # Sequences of runs of 5 to 20 words, most runs followed by one of the same text.
    random = np.random.default_rng(seed)
    runs: list[list[tuple[int, str]]] = []
    for language, tokens in words:
        while tokens:
            n = int(random.integers(5, 21))
            runs.append([(language, w) for w in tokens[:n]])
            tokens = tokens[n:]
    kept = random.random(len(runs)) < 0.7
    moved = [runs[i] for i in random.permutation(np.flatnonzero(~kept))]
    line = [pair for i, run in enumerate(runs) for pair in (run if kept[i] else moved.pop())]
    steps = max(1, -(-len(line) // SEQUENCE))
    number = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, w in line))}
    padded, truth = np.zeros((steps * SEQUENCE, 2), np.int64).T
    padded[:len(line)] = [number[w] for _, w in line]
    truth[:len(line)] = [language for language, _ in line]
    padded, truth = padded.reshape(steps, SEQUENCE).T, truth.reshape(steps, SEQUENCE).T
    lengths = (padded > 0).sum(axis=0)

    features = [word_features(w, lexicon) for w in number]
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    feature = np.concatenate(features)
    weights, moves = np.zeros(shape), np.zeros((len(languages),) * 2)
    squares, move_squares = np.full(shape, 1e-8), np.full(moves.shape, 1e-8)
    one = np.eye(len(languages))
    real = (padded > 0)[:, :, None]
    seen_moves = np.zeros_like(moves)
    np.add.at(seen_moves, (truth[:-1][padded[1:] > 0], truth[1:][padded[1:] > 0]), 1)

    def summed(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(index, v, size) for v in values.T], axis=1)

    for _ in range(STEPS):
        scores = np.vstack([np.zeros(len(languages)), summed(owner, weights[feature], len(features))])
        factors = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -20))
        marginals, pairs = forward_backward(factors[padded], lengths, np.exp(moves), with_pairs=True)
        error = ((one[truth] - marginals) * real).reshape(-1, len(languages))
        by_word = summed(padded.ravel(), error, len(features) + 1)[1:]
        slope = summed(feature, by_word[owner], shape[0]) - 0.1 * weights
        squares += slope ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        slope = seen_moves - pairs - moves
        move_squares += slope ** 2
        moves += 0.3 * slope / np.sqrt(move_squares)
    return Model(languages, lexicon, weights.astype(np.float32), moves)


def trained(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang",
            sample_texts: int = SAMPLE_TEXTS, sample_words: int = SAMPLE_WORDS) -> Model:
    """A model from the labelled rows of ``docs``.

    The driver gets about ``sample_texts`` texts of each language, chosen by a
    hash of their ids, never over twice as many, and at most ``sample_words``
    words of each. Rows with a null in one of the columns don't take part.
    """
    labelled = docs.select(F.col(id_column).alias("id"), F.col(language).alias("lang"),
                           F.col(text).alias("text")).dropna()
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    shares = {row.lang: sample_texts / row.n for row in counts.collect()}
    if not shares:
        return fit([])
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    place = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) / F.lit(1 << 30)
    tokens = F.split(F.lower("text"), r"\s+")
    begin = F.pmod(F.xxhash64("id", F.lit(2)), F.greatest(F.size(tokens) - sample_words, F.lit(1)))
    sample = (labelled.where(place < share)
              .select("lang", F.slice(tokens, begin.cast("int") + 1, sample_words).alias("tokens"))
              .limit(2 * sample_texts * len(shares)))
    return fit(sorted((r.lang, r.tokens) for r in sample.collect()))


def tagged(docs: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct of ``lang_pred`` and ``score`` for each text.

    ``score`` is the share of the text that the predicted language holds. A
    text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language. Ties go to the first language
    in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = Tagger(shared.value)
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for texts in in_slices(batches, TEXTS):
            profile = tagger.profile([t.as_py() or "" for t in texts])
            best = profile.argmax(axis=1) if len(names) > 1 else np.zeros(len(profile), np.int64)
            score = profile.max(axis=1, initial=0)
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.where(score > 0, best, -1)], pa.string()), pa.array(np.minimum(score, 1.0))],
                ["lang_pred", "score"])

    return docs.withColumn(into, tag(F.col(text)))


def predicted(docs: DataFrame, model: Model, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``lang_pred``, ``score``) of every row, as ``tagged`` gives them."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return tagged(rows, model).select(F.col("id").alias(id_column), "language.*")
