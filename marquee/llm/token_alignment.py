"""Which tokens of two tokenizers cover the same bytes, and how often over a corpus.

Both tokenizers cut the same bytes, so their tokens are two ascending lists of
end offsets. Where an end occurs in both lists, the tokens since the last such
end form a group that covers the same bytes on both sides. The lists are
intersected by galloping: each end of the shorter one doubles its steps through
the longer one until it is passed, then halves the last step. The ranks of the
common ends slice both lists into groups; every token of a group's one side
overlaps the group's range on the other.

Counting the pairs of ids that are linked over a corpus takes two passes, with texts in the first
only. Each task gathers documents into blocks of bounded size: the block's distinct
pairs, once each, with the number of its documents that hold them, and for
each document the places of its own pairs among them. Pairs are summed over
the blocks, so a pair that every document holds costs one row a block, and the
sums go back to the blocks the same way.
"""

from __future__ import annotations

import functools
import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.byte_pair import SPLIT_PATTERN
from marquee.llm.storage import in_slices, joined, saved

# Groups with more links than this are counted by distinct ids.
LARGE_GROUP = 4096
# Pairs of a block, summed over its documents.
BLOCK_PAIRS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable
    ones for themselves, the others from U+0100 on."""
    itself = {b for b in range(33, 256) if b not in (*range(127, 161), 173)}
    others = iter(range(256, 512))
    return {chr(b if b in itself else next(others)): b for b in range(256)}


class TwoTokenizers:
    """A byte-level BPE vocabulary (A) and a piece model that adds a leading
    space (B), each with the bytes of its tokens.

    Texts are encoded whole: both libraries take less time for a text than for
    the words of it that a table of known words would lack.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        letters, vocabulary = byte_letters(), json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in vocabulary.items()
                 if letters.keys() >= set(token)}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            a_bytes[rank] = token
        b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                   else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())
        self.a_lengths = np.array([len(t) for t in a_bytes])
        self.b_lengths = np.array([len(t) for t in b_bytes])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a space and the text by both, or None where there are
        none or the tokens don't give these bytes back."""
        if not text:
            return None
        a = np.array(self.a.encode_ordinary(" " + text), np.int32)
        b = np.array(self.b.encode(text, num_threads=1), np.int32)
        whole = b" " + text.encode()
        return (a, b) if joined(self.a_bytes, a) == whole == joined(self.b_bytes, b) else None


@functools.lru_cache(maxsize=2)
def two_tokenizers(tokenizer_json: str, piece_model: bytes) -> TwoTokenizers:
    """Built once per Python worker, not once per task."""
    return TwoTokenizers(tokenizer_json, piece_model)


def common_ends(short: list[int], long: list[int]) -> tuple[list[int], list[int]]:
    """The ranks of the ends that both ascending lists hold, in each of them.
    Both lists have the same last end."""
    in_short, in_long, at = [], [], 0
    for rank, end in enumerate(short):
        if long[at] < end:
            at += 1
            if long[at] < end:  # mostly, the next one is far enough
                step = 1
                while at + step < len(long) and long[at + step] < end:
                    step *= 2
                at = bisect_left(long, end, at + step // 2 + 1, min(at + step, len(long) - 1))
        if long[at] == end:
            in_short.append(rank)
            in_long.append(at)
            at += 1
    return in_short, in_long


@dataclass
class Alignment:
    """Two id sequences over the same bytes, with the tokens before and up to
    the end of each group on both sides."""

    a: np.ndarray
    b: np.ndarray
    a_from: np.ndarray
    a_to: np.ndarray
    b_from: np.ndarray
    b_to: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, a_lengths: np.ndarray, b: np.ndarray, b_lengths: np.ndarray) -> Alignment:
        a_ends, b_ends = np.cumsum(a_lengths).tolist(), np.cumsum(b_lengths).tolist()
        if len(a) <= len(b):
            in_a, in_b = common_ends(a_ends, b_ends)
        else:
            in_b, in_a = common_ends(b_ends, a_ends)
        a_to, b_to = np.array(in_a) + 1, np.array(in_b) + 1
        return cls(a, b, np.append(0, a_to[:-1]), a_to, np.append(0, b_to[:-1]), b_to)

    def sizes(self) -> np.ndarray:
        """Links of each group: all pairs of its tokens."""
        return (self.a_to - self.a_from) * (self.b_to - self.b_from)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs, ascending, as ``A id * 2**32 + B id``, and
        how many links each has."""
        sizes = self.sizes()
        large = np.flatnonzero(sizes > LARGE_GROUP)
        sizes[large] = 0
        group = np.repeat(np.arange(len(sizes)), sizes)
        nth = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = (self.b_to - self.b_from)[group]
        a, b = self.a.astype(np.int64), self.b.astype(np.int64)
        found = [(a[self.a_from[group] + nth // width] << 32) + b[self.b_from[group] + nth % width]]
        if not len(large):
            return np.unique(found[0], return_counts=True)
        links = [np.ones(len(group), np.int64)]
        for g in large:
            a_ids, a_times = np.unique(a[self.a_from[g]:self.a_to[g]], return_counts=True)
            b_ids, b_times = np.unique(b[self.b_from[g]:self.b_to[g]], return_counts=True)
            found.append(((a_ids[:, None] << 32) + b_ids).ravel())
            links.append((a_times[:, None] * b_times).ravel())
        distinct, place = np.unique(np.concatenate(found), return_inverse=True)
        times = np.zeros(len(distinct), np.int64)
        np.add.at(times, place, np.concatenate(links))
        return distinct, times

    def text(self, written: pa.BinaryArray, a_kinds: int, b_kinds: int) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3``. ``written`` is ``written_ids``."""
        order = np.empty(len(self.a) + len(self.b), np.int64)
        a_code, b_code = self.a.astype(np.int64), self.b + np.int64(2 * a_kinds)
        a_code[self.a_to - 1] += a_kinds
        b_code[self.b_to - 1] += b_kinds
        order[np.arange(len(self.a)) + np.repeat(self.b_from, self.a_to - self.a_from)] = a_code
        order[np.arange(len(self.b)) + np.repeat(self.a_to, self.b_to - self.b_from)] = b_code
        return joined(written, order)[:-1]


def written_ids(a_kinds: int, b_kinds: int) -> pa.BinaryArray:
    """Every A id with a comma, with a bar, every B id with a comma, with a semicolon."""
    return pa.array([b"%d%c" % (i, sign) for kinds, signs in ((a_kinds, b",|"), (b_kinds, b",;"))
                     for sign in signs for i in range(kinds)], pa.binary())


def aligned(docs: DataFrame, tokenizer_json: str, piece_model: bytes,
            id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Both tokenizations of every document and their groups: the id, ``a_ids``, ``b_ids``, and for
    each group the number of tokens up to its end, ``a_ends`` and ``b_ends``.

    Null and empty texts, and texts that either tokenizer doesn't give back
    byte by byte, have empty arrays. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    @F.arrow_udf("struct<a_ids:array<int>,b_ids:array<int>,a_ends:array<int>,b_ends:array<int>>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = two_tokenizers(*shared.value)
        for texts in in_slices(batches):
            rows = [(x.a, x.b, x.a_to, x.b_to) if (x := _alignment(both, t.as_py())) else ([], [], [], [])
                    for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([row[i] for row in rows], pa.list_(pa.int32())) for i in range(4)],
                ["a_ids", "b_ids", "a_ends", "b_ends"])

    return docs.select(id_column, align(text).alias("found")).select(id_column, "found.*")


def _alignment(both: TwoTokenizers, text: str | None) -> Alignment | None:
    ids = both.encode(text or "")
    return ids and Alignment.of(ids[0], both.a_lengths[ids[0]], ids[1], both.b_lengths[ids[1]])


# Per document of a block.
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _blocks(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """The documents (id, text) in blocks: their counts and digests, the
    block's distinct pairs with the number of documents that hold each, and
    the places and links of every document's pairs among them."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = two_tokenizers(*shared.value)
        kinds = len(both.a_bytes), len(both.b_bytes)
        written = written_ids(*kinds)
        number, held, ids, counts, digests, pairs, links = TaskContext.get().partitionId() << 32, 0, [], [], [], [], []

        def block() -> pa.RecordBatch:
            distinct, places, holding = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            columns = {
                "block": number, "pairs": distinct, "holding": holding, "id": pa.concat_arrays(ids),
                **dict(zip(COUNTS, np.array(counts).T, strict=True)), "groups_sha256": digests,
                "held": np.array([len(p) for p in pairs]),
                "places": pa.compress(places.astype(np.int32).tobytes(), codec="zstd", asbytes=True),
                "links": pa.compress(np.concatenate(links).tobytes(), codec="zstd", asbytes=True),
            }
            return pa.RecordBatch.from_arrays([pa.array([c]) if not isinstance(c, pa.Array) else
                                               pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
                                               for c in columns.values()], list(columns))

        for batch in in_slices(batches, 100):
            ids.append(batch["id"])
            for text in batch["text"]:
                found = _alignment(both, text.as_py())
                if found:
                    distinct, times = found.pairs()
                    counts.append([len(found.a), len(found.b), len(found.a_to), int(found.sizes().sum())])
                    digests.append(hashlib.sha256(found.text(written, *kinds)).hexdigest())
                else:
                    distinct, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
                    counts.append([0] * len(COUNTS))
                    digests.append("")
                pairs.append(distinct)
                links.append(times)
                held += len(distinct) + 1
            if held >= BLOCK_PAIRS:
                yield block()
                number, held, ids, counts, digests, pairs, links = number + 1, 0, [], [], [], [], []
        if pairs:
            yield block()

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(gather, f"block long, pairs array<long>, holding array<long>, id array<{id_type}>, "
                           + "".join(f"{c} array<long>, " for c in COUNTS)
                           + "groups_sha256 array<string>, held array<long>, places binary, links binary")


def link_support(docs: DataFrame, tokenizer_json: str, piece_model: bytes,
                 id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """How well the corpus supports the links of each document's tokens.

    A link is a pair of an A and a B token in one group; its support is the
    number of documents that hold a link between the same two ids. Returns per
    row of ``docs`` the id, the numbers of A and B tokens, groups and links, ``n_best`` (links
    with the highest support of their A id), ``count_sum`` (the support of all links) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer doesn't give back
    byte by byte, have zeros and an empty digest. Repeated rows count and stay
    repeated; an empty table gives an empty result.
    """
    blocks = saved(_blocks(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")),
                           tokenizer_json, piece_model), "aligned-blocks")
    pairs = blocks.select("block", F.inline(F.arrays_zip("pairs", "holding"))).withColumnRenamed("pairs", "pair")
    support = pairs.groupBy("pair").agg(F.sum("holding").alias("documents"))
    best = support.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    judged = saved(support.join(best, F.shiftright("pair", 32) == F.col("a"))
                   .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair-support")
    known = (pairs.join(judged, "pair").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("pair", "documents", "best"))).alias("known")))
    columns = ["id", *COUNTS, "groups_sha256", "held", "places", "links"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            if not len(batch):
                continue
            row = {c: batch[c].flatten() if pa.types.is_list(batch[c].type) else batch[c] for c in batch.schema.names}
            places, links = (np.frombuffer(pa.decompress(row[c][0].as_py(), size * int(np.sum(row["held"].to_numpy())),
                                                         codec="zstd"), kind)
                             for c, size, kind in (("places", 4, np.int32), ("links", 8, np.int64)))
            ends = np.append(0, np.cumsum(row["held"].to_numpy()))
            sums = []
            for values in (row["best"].to_numpy(zero_copy_only=False), row["documents"].to_numpy()):
                total = np.append(0, np.cumsum(values[places] * links))
                sums.append(pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64()))
            yield pa.RecordBatch.from_arrays([row["id"], *(row[c] for c in COUNTS), *sums, row["groups_sha256"]],
                                             [id_column, *COUNTS, "n_best", "count_sum", "groups_sha256"])

    scored = blocks.join(known, "block", "left").select(
        *columns, F.coalesce("known.documents", F.array().cast("array<long>")).alias("documents"),
        F.coalesce("known.best", F.array().cast("array<boolean>")).alias("best"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return scored.mapInArrow(score, f"`{id_column}` {id_type}, " + "".join(f"{c} long, " for c in COUNTS)
                             + "n_best long, count_sum long, groups_sha256 string")
