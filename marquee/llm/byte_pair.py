"""Byte-level BPE: whole texts to token ids and back.

Encoding finds the exact result of the merge procedure without merging. A
token sequence is the merge result if and only if every two neighbours are
compatible, that is, merging the bytes of both yields just these two tokens.
So each piece of the split pattern is read from left to right: take the
longest token that starts here, fall back to shorter ones while the pair with
the previous token is not compatible, and step back when none is left. As
every prefix has one valid encoding only, a position that was given up is
never tried again, which keeps the work linear in the piece's length.

All tokens that start at each position come from one pass of an Aho-Corasick
automaton. Bytes stand for themselves as Latin-1 characters, so the automaton
for strings works on bytes. Compatibility answers and the codes of short
pieces are remembered in tables of bounded size.

Rows are independent: a lost executor costs the tasks it ran, and memory
holds one Arrow batch and the bounded tables.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import in_slices, joined

# Pieces that are encoded separately: contractions, words, numbers, other
# characters and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SPACE_AFTER_SPACE = re.compile(r"\s ").search

REMEMBERED = 400_000
REMEMBERED_PAIRS = 600_000
LONGEST_REMEMBERED = 40


def read_ranks(path: str) -> bytes:
    """Content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class Vocabulary:
    """Tokens of a rank file, as Latin-1 strings, with their automaton."""

    def __init__(self, rank_file: bytes):
        self.ranks: dict[str, int] = {}
        for line in rank_file.splitlines():
            if line.strip():
                token, rank = line.split()
                self.ranks[base64.b64decode(token).decode("latin-1")] = int(rank)
        self.tokens: list[str] = [""] * (max(self.ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        # A node's branches are searched in the order of their addition, so
        # frequent tokens, which have low ranks, go first.
        for token, rank in sorted(self.ranks.items(), key=lambda x: x[1]):
            self.tokens[rank] = token
            if len(token) > 1:
                self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.lengths = [len(t) for t in self.tokens]
        self.token_bytes = pa.array([t.encode("latin-1") for t in self.tokens], pa.binary())
        self._compatible: dict[int, bool] = {}

    def merge(self, piece: str) -> list[int]:
        """The defining procedure: join the neighbours of lowest rank until
        none can be joined. Quadratic; used on two tokens at a time."""
        parts, none = list(piece), len(self.tokens)
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
            lowest = min(ranked)
            if lowest == none:
                break
            at = ranked.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives back the two; a left
        of -1 asks whether merging the right one's bytes gives it."""
        known = self._compatible.get((left << 32) + right)
        if known is None:
            if len(self._compatible) >= REMEMBERED_PAIRS:
                self._compatible.clear()
            if left < 0:
                known = self.merge(self.tokens[right]) == [right]
            else:
                known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self._compatible[(left << 32) + right] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 characters."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, lengths, known = len(piece), self.lengths, self._compatible
        starting = [[self.ranks[byte]] for byte in piece]
        for end, token in self.automaton.iter(piece):
            starting[end + 1 - lengths[token]].append(token)  # the longest comes last
        out: list[int] = []
        given_up = bytearray(size + 1)
        at, previous = 0, -1
        while at < size:
            choices = starting[at]
            while choices:
                token = choices.pop()
                end = at + lengths[token]
                if given_up[end]:
                    continue
                fits = known.get((previous << 32) + token)
                if fits or fits is None and self.compatible(previous, token):
                    out.append(token)
                    at, previous = end, token
                    break
            else:
                given_up[at] = 1
                at -= lengths[out.pop()]
                previous = out[-1] if out else -1
        return out


class Remembered(dict):
    """Strings to packed 32-bit ids, made on demand. When the table is full
    it becomes the older one, from which strings still in use come back."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, text: str) -> bytes:
        packed = self.older.get(text)
        if packed is None:
            packed = self.make(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= self.most // 2:
                self.older = dict(self)
                self.clear()
            self[text] = packed
        return packed


class TextEncoder:
    """Whole texts to packed ids.

    White space that follows another character always starts a new piece. So
    a text without white space before a space can be cut at its spaces, and
    the ids of each word with its leading space be remembered; the pattern
    then runs over new words only. Other texts go through the pattern whole.
    """

    def __init__(self, rank_file: bytes):
        self.vocabulary = Vocabulary(rank_file)
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.piece = Remembered(self.encode_piece, REMEMBERED // 2)
        self.spaced_word = Remembered(self.encode_spaced, REMEMBERED)

    def encode_piece(self, piece: str) -> bytes:
        return array("i", self.vocabulary.encode_piece(piece.encode().decode("latin-1"))).tobytes()

    def encode_spaced(self, word: str) -> bytes:
        """Letters with a leading space are one piece. Beyond the scripts up to
        Cyrillic, only the pattern knows which characters are letters."""
        one_piece = word.isalpha() and max(word) < "\u0500"
        return self.encode_piece(" " + word) if one_piece else self.by_pieces(" " + word)

    def by_pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece.__getitem__, self.pieces(text)))

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not rest or not first or SPACE_AFTER_SPACE(text):
            return self.by_pieces(text)
        return self.by_pieces(first) + b"".join(map(self.spaced_word.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def text_encoder(rank_file: bytes) -> TextEncoder:
    """Built once per Python worker, not once per task."""
    return TextEncoder(rank_file)


def encoder(spark: SparkSession, rank_file: bytes):
    """A function from a text column to its column of token ids
    (``array<int>``). A null text counts as empty and gives an empty array.

    ``rank_file`` is the content of a rank file (under a megabyte for 50,000
    tokens), broadcast to the executors.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = text_encoder(shared.value).encode
        for texts in in_slices(batches):
            packed = [ids_of(t.as_py() or "") for t in texts]
            ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int64)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode


def decoder(spark: SparkSession, rank_file: bytes):
    """A function from a column of token ids to the bytes they stand for
    (``binary``; null ids give null). An id outside the vocabulary fails."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = text_encoder(shared.value).vocabulary.token_bytes
        for ids in in_slices(batches):
            yield pa.array([joined(tokens, i.values.to_numpy()) if i.is_valid else None for i in ids], pa.binary())

    return decode


def encoded(docs: DataFrame, rank_file: bytes, text: str = "text",
            into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of a text column. All other columns pass
    unchanged; an existing column ``into`` is replaced."""
    return docs.withColumn(into, encoder(docs.sparkSession, rank_file)(F.col(text)))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: doc_id, n_tokens, the SHA-256 of its ids (decimal, joined
    by one space) and the SHA-256 of the bytes that the ids decode to.

    Equal digests of text and decoded bytes prove the round trip. Null and
    empty texts have no tokens and the digests of the empty string. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    ids = encoded(docs.select("doc_id", "text"), rank_file)
    decode = decoder(docs.sparkSession, rank_file)
    return ids.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(decode("token_ids")).alias("decoded_sha256"),
    )


def _sha256(column: Column) -> Column:
    return F.sha2(column, 256)
