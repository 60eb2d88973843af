"""Token ids in wavelet-matrix files: one compressed file a shard that still
answers questions.

A wavelet matrix stores a sequence of ids as one plane of bits for each binary
digit, highest first; every plane deals the sequence stably into zeros and
ones for the next one. With the ones before each block known, any id, the
number of times an id occurs in a range, and the place of its n-th occurrence
follow from one or two blocks of each plane. Blocks are compressed one by one,
so a question about a file reads a few kilobytes of it.

Documents are written in ascending order of their ids: Spark deals them to
tasks by ranges and sorts each range, and every task streams its range into
files of bounded size, so no task holds more than one file's ids. A file's name is
new for each attempt, and only files that a finished task reports count; lost
executors cost their tasks alone.

Layout of a file: the blocks of all planes; an Arrow stream with each block's
end and the ones before it; an Arrow stream with each document's id and the
end of its ids; the offsets of both streams and the signature.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.byte_pair import Remembered
from marquee.llm.storage import in_slices, saved
from marquee.sources.lines import filesystem_for

SIGNATURE = b"WMX1"
TAIL = struct.Struct("<QQ4s")
BLOCK_BITS = 1 << 16
SHARD_TOKENS = 1 << 22
REMEMBERED = 800_000

# Texts whose lower case lies below this character need no composing, and a letter's lower case
# doesn't depend on its neighbours.
LATIN_END = "\u0250"
LATIN = "".join(map(chr, range(ord(LATIN_END))))
BEYOND_LATIN = re.compile(f"[^\\0-{LATIN[-1]}]").search

FILES = "file string, part int, number int, documents long, tokens long"


class WordTokenizer:
    """Texts to packed 32-bit ids, by a tokenizer that drops white space.

    Such a tokenizer cuts a text into pieces whose ids don't depend on each other, so
    the ids of each piece are remembered, in a table of bounded size. Latin texts
    are lower-cased and cut here, by the tokenizer's own pattern, and new
    pieces go to the library's merges. Other texts are cut at spaces, and
    words with other letters go through the whole library.
    """

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        split, to_bytes = described["pre_tokenizer"]["pretokenizers"]
        if to_bytes["type"] != "ByteLevel" or not split["invert"] or not described["model"]["end_of_word_suffix"]:
            raise ValueError("the tokenizer must drop white space and merge the bytes of words")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.special = [t["content"].lower() for t in described["added_tokens"]]
        self.pieces = re.compile(latin_pattern(split["pattern"]["Regex"])).findall
        byte_letters = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.as_bytes = {ord(c): byte_letters(c)[0][0] for c in LATIN if byte_letters(c)}
        self.piece = Remembered(self.encode_piece, REMEMBERED)
        self.word = Remembered(self.encode_word, REMEMBERED // 4)

    def encode_piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(piece.translate(self.as_bytes))]).tobytes()

    def encode_latin(self, text: str) -> bytes | None:
        lower = text.lower()
        if BEYOND_LATIN(lower) or any(s in lower for s in self.special):
            return None
        return b"".join(map(self.piece.__getitem__, self.pieces(lower)))

    def encode_word(self, word: str) -> bytes:
        ids = self.encode_latin(word)
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes() if ids is None else ids

    def encode(self, text: str) -> bytes:
        ids = self.encode_latin(text)
        return b"".join(map(self.word.__getitem__, text.split(" "))) if ids is None else ids


def latin_pattern(pattern: str) -> str:
    r"""The pattern with the Latin characters of ``\p{L}``, ``\p{N}`` and ``\s``, which must stand in
    brackets, written out."""
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        # The information separators are white space to Python alone.
        members = [c for c in LATIN if regex.match(kind, c) and not "\x1c" <= c <= "\x1f"]
        pattern = pattern.replace(kind, "".join(map(re.escape, members)))
    return pattern


@functools.lru_cache(maxsize=2)
def word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """Built once per Python worker, not once per task."""
    return WordTokenizer(tokenizer_json)


def packed_file(ids: np.ndarray, documents: pa.Array, ends: list[int]) -> list[bytes]:
    """The parts of a file with these ids (at least one), and the documents
    that end after so many of them."""
    parts, block_ends, ones_before, written = [], [], [], 0
    digits = max(1, int(ids.max()).bit_length())
    ids = ids.astype(narrow_type(digits))
    for digit in reversed(range(digits)):
        ones = (ids >> digit & 1).astype(bool)
        bits, counted = np.packbits(ones, bitorder="little").tobytes(), 0
        for at in range(0, len(ids), BLOCK_BITS):
            block = bits[at // 8:(at + BLOCK_BITS) // 8].ljust(BLOCK_BITS // 8, b"\0")
            parts.append(pa.compress(block, codec="zstd", asbytes=True))
            written += len(parts[-1])
            block_ends.append(written)
            ones_before.append(counted)
            counted += int(np.count_nonzero(ones[at:at + BLOCK_BITS]))
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
    index = _stream(end=pa.array(block_ends, pa.int64()), ones_before=pa.array(ones_before, pa.int64()))
    contents = _stream(id=documents, end=pa.array(ends, pa.int64()))
    return [*parts, index, contents, TAIL.pack(written, written + len(index), SIGNATURE)]


def narrow_type(digits: int) -> type[np.unsignedinteger]:
    """Ids of so many binary digits move twice as fast in 16 bits as in 32."""
    return np.uint16 if digits <= 16 else np.uint32


def _stream(**columns: pa.Array) -> bytes:
    table, out = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


class TokenFile:
    """One file's ids and documents, read block by block as they are asked for."""

    def __init__(self, path: str):
        filesystem, at = filesystem_for(path)
        self.file = filesystem.open_input_file(at)
        size = self.file.size()
        index_at, documents_at, signature = TAIL.unpack(self.file.read_at(TAIL.size, size - TAIL.size))
        if signature != SIGNATURE:
            raise ValueError(f"{path} is no token file")
        index = pa.ipc.open_stream(self.file.read_at(documents_at - index_at, index_at)).read_all()
        self.documents = pa.ipc.open_stream(
            self.file.read_at(size - TAIL.size - documents_at, documents_at)).read_all().combine_chunks()
        self.length = self.documents["end"][-1].as_py()
        self.blocks = -(-self.length // BLOCK_BITS)
        self.digits = len(index) // self.blocks
        self.ends = index["end"].to_numpy().reshape(self.digits, self.blocks)
        self.ones_before = index["ones_before"].to_numpy().reshape(self.digits, self.blocks)
        self.block = functools.lru_cache(maxsize=4 * self.digits)(self._read_block)
        self.zeros = [self.length - self._ones(plane, self.length) for plane in range(self.digits)]

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def _read_block(self, plane: int, block: int) -> bytes:
        nth = plane * self.blocks + block
        start = int(self.ends.flat[nth - 1]) if nth else 0
        packed = self.file.read_at(int(self.ends.flat[nth]) - start, start)
        return pa.decompress(packed, BLOCK_BITS // 8, codec="zstd", asbytes=True)

    def _ones(self, plane: int, at: int) -> int:
        """Ones before a place of a plane."""
        block = min(at // BLOCK_BITS, self.blocks - 1)
        bits = int.from_bytes(self.block(plane, block), "little") & ((1 << at - block * BLOCK_BITS) - 1)
        return int(self.ones_before[plane, block]) + bits.bit_count()

    def _place(self, plane: int, one: int, nth: int) -> int:
        """Place of the n-th one, or zero, of a plane, counted from 0."""
        before = self.ones_before[plane]
        if not one:
            before = np.arange(self.blocks) * BLOCK_BITS - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(np.frombuffer(self.block(plane, block), np.uint8), bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == one)[nth - int(before[block])])

    def _down(self, plane: int, one: int, at: int) -> int:
        """Where a place of a plane stands in the next one, among its equals."""
        ones = self._ones(plane, at)
        return self.zeros[plane] + ones if one else at - ones

    def token(self, at: int) -> int:
        """The id at a place."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        found = 0
        for plane in range(self.digits):
            one = self.block(plane, at // BLOCK_BITS)[at % BLOCK_BITS // 8] >> at % 8 & 1
            found, at = found << 1 | one, self._down(plane, one, at)
        return found

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        if token >> self.digits:
            return 0, 0
        for plane in range(self.digits):
            one = token >> self.digits - 1 - plane & 1
            start, stop = self._down(plane, one, start), self._down(plane, one, stop)
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` up to before ``stop``."""
        first, last = self._range(token, start, self.length if stop is None else stop)
        return last - first

    def locate(self, token: int, nth: int) -> int:
        """Place of an id's n-th occurrence, counted from 0."""
        first, last = self._range(token, 0, self.length)
        if not 0 <= nth < last - first:
            raise IndexError(nth)
        at = first + nth
        for plane in reversed(range(self.digits)):
            one = token >> self.digits - 1 - plane & 1
            at = self._place(plane, one, at - self.zeros[plane] if one else at)
        return at

    def all_tokens(self) -> np.ndarray:
        """All ids in order, by one pass over the planes, lowest digit first."""
        kind = narrow_type(self.digits)
        ids = np.zeros(self.length, kind)
        for plane in reversed(range(self.digits)):
            bits = b"".join(self._read_block(plane, b) for b in range(self.blocks))
            ones = np.unpackbits(np.frombuffer(bits, np.uint8), count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[plane]]
            above[ones] = ids[self.zeros[plane]:] | kind(1 << self.digits - 1 - plane)
            ids = above
        return ids


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_token: int,
                      id_column: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Writes the ids of all documents, each followed by ``end_token``, to files
    in ``folder``, in ascending order of ``id_column``.

    Returns one row per file: its path, its place (part, number), and how many documents
    and ids it holds. A null or empty text gives the end token alone. Null
    ids come first, repeated ids stand side by side in the order of a hash of
    their texts, and repeated rows are all written. An empty table gives no files.
    A file ends with the document that fills it, so one longer than
    ``shard_tokens`` has its own length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(shared.value).encode, array("I", [end_token]).tobytes()
        filesystem, local = filesystem_for(folder)
        filesystem.create_dir(local, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        packed, documents, ends, tokens = [], [], [], 0

        def closed() -> pa.RecordBatch:
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            ids = np.frombuffer(b"".join(packed), np.uint32)
            with filesystem.open_output_stream(f"{local}/{name}") as out:
                for piece in packed_file(ids, pa.concat_arrays(documents), ends):
                    out.write(piece)
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"]), pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([len(ends)], pa.int64()), pa.array([tokens], pa.int64())],
                ["file", "part", "number", "documents", "tokens"])

        for batch in in_slices(batches):
            first = 0
            for at, value in enumerate(batch["text"]):
                packed.append(encode(value.as_py() or "") + end)
                tokens += len(packed[-1]) // 4
                ends.append(tokens)
                if tokens >= shard_tokens:
                    documents.append(batch["id"].slice(first, at + 1 - first))
                    yield closed()
                    packed, documents, ends, tokens = [], [], [], 0
                    first, number = at + 1, number + 1
            if first < len(batch):
                documents.append(batch["id"].slice(first))
        if ends:
            yield closed()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    order = ["id", F.xxhash64("text")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ranges.mapInArrow(write, FILES), "token-file-list")


def read_token_files(spark: SparkSession, files: DataFrame, id_type: str = "long") -> DataFrame:
    """The documents in the files that ``write_token_files`` returned: doc_id
    (of ``id_type``), ``start`` (the number of ids before it in all files), ``n_tokens`` and
    ``token_ids``, 32 bits each, lowest byte first.

    The driver holds one row for each file, as for any table that Spark reads.
    """
    listed, start = [], 0
    for row in files.orderBy("part", "number").select("file", "tokens").collect():
        listed.append((row.file, start))
        start += row.tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with TokenFile(row["file"]) as found:
                    ids = found.all_tokens().astype("<u4")
                    ends = found.documents["end"].to_numpy()
                    documents = pa.RecordBatch.from_arrays(
                        [found.documents["id"].combine_chunks(), pa.array(np.append(0, ends[:-1])), pa.array(ends)],
                        ["doc_id", "start", "end"])
                for part in in_slices(iter([documents])):
                    starts, ends = part["start"].to_numpy(), part["end"].to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(starts + row["start"]), pa.array(ends - starts),
                         pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "token_ids"])

    rows = spark.createDataFrame(listed, "file string, start long").repartition(max(1, len(listed)))
    return rows.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, token_ids binary")
