"""Near copies: MinHash bands propose, odd sketches estimate, sets decide.

1. Each text becomes its set of word shingles (64-bit hashes) and is described
   by 512 MinHash values. The first 160 form 32 bands of five. All 512 are
   folded into an odd sketch: each value flips one of 1,024 bits. The bits in
   which two sketches differ tell how many values differ, and so estimate the
   Jaccard similarity, best where it is high, at 128 bytes a text.
2. Texts with equal sets are one candidate from here on, so exact copies cost
   nothing.
3. Candidates that share a band meet in blocks of bounded size. A block reports
   only enough of the pairs that look alike to connect what they connect: fewer
   pairs than texts. What is connected this way is a cluster, and every link
   lies within one.
4. The full sets of each cluster meet in blocks again, once and not once a
   band. There the sets decide, and again a block reports only the links that
   connect something new. So neither step writes all pairs of a large group.

In both steps each text of a large group first meets one block, and a few hubs
that all blocks share. Only texts that this leaves outside the group's largest
part then meet the whole group. So a group of copies costs in proportion to its
size, and no link between different parts is missed.

A pair of similarity 0.8 shares no band with probability 3 in a million. The
threshold of the estimate lies four standard deviations below the limit.

Steps end in tables in the shared folder, so lost executors repeat one step at
most. No task holds more than two blocks of sketches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import in_slices, saved
from marquee.operators.components import connected_components

WORDS = 5
SIMILAR_PERCENT = 85
VALUES = 512
BANDS, ROWS = 32, 5
BITS = 1024
# Hashes of full sets on each side of a block, 8 MB. A text counts for at least
# 256 of them, so that a side has 4,096 texts at most.
BLOCK_ITEMS = 1 << 20
LEAST_ITEMS = 256
HUB_SHARE = 16  # hubs fill about this part of a block

# A-Z to lower case, white space to a space, all other bytes to themselves.
PLAIN_BYTES = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_seeds = np.random.default_rng(20240101)
FACTORS = _seeds.integers(1 << 31, dtype=np.uint32, size=VALUES) * np.uint32(2) + np.uint32(1)
OFFSETS = _seeds.integers(1 << 32, dtype=np.uint32, size=VALUES)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64), dtype=np.uint64)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words; a shorter
    text has one, an empty one none."""
    data = np.frombuffer(b" " + (text or "").encode().translate(PLAIN_BYTES) + b" ", np.uint8)
    edges = np.flatnonzero((data[1:] == 32) != (data[:-1] == 32))
    if not len(edges):
        return np.empty(0, np.uint64)
    start, end = edges[0::2], edges[1::2]
    sums = np.cumsum(data * powers(BASE, len(data)), dtype=np.uint64)
    word = scrambled((sums[end] - sums[start]) * powers(BASE_INVERSE, len(data))[start])
    run = min(words, len(word))
    joined = np.full(len(word) - run + 1, run, np.uint64)
    for i in range(run):
        joined = joined * BASE + word[i:len(word) - run + 1 + i]
    return np.unique(scrambled(joined))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of 512 hash functions."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 256):
        part = low[at:at + 256, None] * FACTORS + OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """1,024 bits as bytes; each MinHash value flips one."""
    place = scrambled(values.astype(np.uint64) + (np.arange(VALUES, dtype=np.uint64) << np.uint64(32)))
    flips = np.bincount((place % np.uint64(BITS)).astype(np.int64), minlength=BITS)
    return np.packbits((flips & 1).astype(np.uint8))


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of MinHash values."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = scrambled(keys * BASE + column)
    return keys.view(np.int64)


def most_different_bits(similar_percent: int) -> int:
    """The number of differing bits up to which a pair is confirmed on the
    sets: that of a similarity four standard deviations below the limit."""
    limit = similar_percent / 100
    lowest = limit - 4 * np.sqrt(limit * (1 - limit) / VALUES)
    return int(np.ceil(BITS / 2 * (1 - np.exp(-4 * VALUES * (1 - lowest) / BITS)))) + 8


def described(docs: DataFrame, id_column: str, text: str, words: int) -> DataFrame:
    """(id, text_hash, n_shingles, digest of the set, band keys, odd sketch)."""
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (f"id {id_type}, text_hash long, n_shingles long, digest binary, bands array<long>, sketch binary")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows: list[tuple] = []
            for text in batch["text"]:
                found = shingles(text.as_py(), words)
                if len(found):
                    values = minhash(found)
                    rows.append((len(found), hashlib.blake2b(found, digest_size=16).digest(),
                                 band_keys(values), odd_sketch(values).tobytes()))
                else:
                    rows.append((0, None, None, None))
            n, digest, bands, sketch = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.record_batch([batch["id"], batch["text_hash"], pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                                  ["id", "text_hash", "n_shingles", "digest", "bands", "sketch"])

    return _identified(docs, id_column, text).mapInArrow(describe, schema)


def _identified(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(id, text, text_hash): an id may be null or repeated, so the text's hash tells rows apart with it."""
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))


def links_in_block(ids: np.ndarray, sides: np.ndarray, sketches: np.ndarray, most: int,
                   linked: Callable[[int, np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """Enough pairs to connect what all pairs of the block connect, most similar
    first. A pair differs in ``most`` bits at most, passes ``linked``, which
    compares one text with several, and is from both sides if there are two."""
    labels, crossing = np.arange(len(ids)), len(np.unique(sides)) > 1
    for i in range(len(ids) - 1):
        bits = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        close = (bits <= most) & (labels[i + 1:] != labels[i])
        if crossing:
            close &= sides[i + 1:] != sides[i]
        found = np.flatnonzero(close)
        found = found[np.argsort(bits[found], kind="stable")] + i + 1
        if linked is not None and len(found):
            found = found[linked(i, found)]
        if len(found):
            joined, first = np.unique(labels[found], return_index=True)
            labels[np.isin(labels, joined)] = labels[i]
            for j in found[first]:
                yield int(ids[i]), int(ids[j])


def similar_to(items: np.ndarray, ends: np.ndarray, similar_percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares a block's sets, which lie one after the other in ``items``."""
    codes = np.unique(items, return_inverse=True)[1]
    sizes, marked = np.diff(ends), np.zeros(len(items), bool)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[ends[i]:ends[i + 1]]
        marked[own] = True
        common = np.array([np.count_nonzero(marked[codes[ends[j]:ends[j + 1]]]) for j in others])
        marked[own] = False
        return 100 * common >= similar_percent * (sizes[i] + sizes[others] - common)

    return linked


def connecting_links(rows: DataFrame, contents: DataFrame, most: int,
                     similar_percent: int | None = None) -> DataFrame:
    """(a, b): links that connect what all pairs within each group connect.

    ``rows`` (group, id, weight) says who meets whom and what share of a block
    an id takes, ``contents`` has each id's sketch and, with
    ``similar_percent``, its set (``items``)."""
    def dealt(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), parts).cast("int")

    def every(parts: str) -> Column:
        return F.sequence(F.lit(0), F.col(parts) - 1)

    def found(blocks: DataFrame) -> DataFrame:
        met = blocks.select("group", "low", "high", "side", "id").join(contents, "id")
        return links(met, most, similar_percent).where("a <> b")

    sizes = (rows.groupBy("group")
             .agg(F.count("*").alias("n"), F.ceil(F.sum("weight") / BLOCK_ITEMS).cast("int").alias("blocks"))
             .where("n > 1").drop("n"))
    sized = rows.join(sizes, "group")
    hub = F.pmod(F.xxhash64("id", F.lit("hub")), F.col("blocks") * HUB_SHARE) == 0
    near = saved(found(sized.withColumn("low", F.explode(F.when(hub, every("blocks")).otherwise(F.array(dealt("blocks")))))
                       .withColumn("high", F.col("low")).withColumn("side", F.lit(0))), "links-in-blocks")
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return near

    labelled = saved(large.join(_groups(near), "id", "left").select(
        "group", "id", "weight", "blocks", F.coalesce("component", "id").alias("label")), "large-groups")
    parts = (labelled.groupBy("group", "label").agg(F.sum("weight").alias("weight")).groupBy("group")
             .agg(F.max_by("label", F.struct("weight", "label")).alias("largest"),
                  F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_ITEMS).cast("int").alias("parts")).where("parts > 0"))
    apart = labelled.join(parts, "group")
    whole = apart.withColumn("low", dealt("blocks")).withColumn("high", F.explode(every("parts"))).withColumn("side", F.lit(0))
    rest = (apart.where("label <> largest").withColumn("low", F.explode(every("blocks")))
            .withColumn("high", dealt("parts")).withColumn("side", F.lit(1)))
    return near.unionByName(saved(found(whole.unionByName(rest)), "links-between-blocks"))


def links(members: DataFrame, most: int, similar_percent: int | None = None) -> DataFrame:
    """(a, b) with a <= b: connecting pairs among ``members`` (group, low, high,
    side, id, sketch), of which the first three name a block. With
    ``similar_percent``, their sets (``items``) decide."""
    blocks = ["group", "low", "high"]
    columns = [*blocks, "side", "id", "sketch", *(["items"] if similar_percent else [])]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def found(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table[c].to_numpy() for c in blocks], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            ids, sides = table["id"].to_numpy(), table["side"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            pairs = set()
            for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                if b - a > 1:
                    linked = None
                    if similar_percent:
                        sets = table["items"].slice(a, b - a).combine_chunks()
                        ends = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
                        linked = similar_to(sets.flatten().to_numpy(), ends, similar_percent)
                    pairs.update((min(p), max(p)) for p in links_in_block(
                        ids[a:b], sides[a:b], sketches[a:b], most, linked))
            a, b = zip(*sorted(pairs), strict=True) if pairs else ((), ())
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            last = [table[c][-1] for c in blocks] if len(table) else None
            if last is None:
                continue
            # The last block may go on in the next batch.
            same = np.logical_and.reduce([table[c].to_numpy() == v.as_py()
                                          for c, v in zip(blocks, last, strict=True)])
            begins = int(np.argmax(same))
            rest = table.slice(begins)
            if begins:
                yield found(table.slice(0, begins))
        if rest is not None:
            yield found(rest)

    return (members.repartition(*blocks).sortWithinPartitions(*blocks).select(*columns)
            .mapInArrow(find, "a long, b long").distinct())


def similar_sets(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = WORDS,
                 similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents linked by near-equal sets of word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Two documents are linked if 100 times the size of the sets' intersection
    is at least ``similar_percent`` times that of their union. Returns one row
    per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, its own included), ``kept`` (whether that is its
    own) and ``text_hash``. Null, empty and blank texts have no shingles and no links; of equal
    ones each stays. Every text of a repeated or null id is compared. A null id is
    no group's smallest unless the group has no other.
    """
    sets = saved(described(docs, id_column, text, words), "shingle-sets")
    row = F.struct("text_hash", "id")
    equal = saved(sets.where("digest IS NOT NULL").groupBy("digest")
                  .agg(F.min("id").alias("least_id"), F.min(row).alias("row"))
                  .withColumn("set_id", F.monotonically_increasing_id()), "equal-sets")
    one_each = saved(sets.join(equal, "digest").where(row.eqNullSafe(F.col("row"))).dropDuplicates(["digest"])
                     .select(F.col("set_id").alias("id"), "n_shingles", "bands", "sketch"), "distinct-sets")

    sketches = one_each.select("id", "sketch")
    in_bands = one_each.select(F.explode("bands").alias("group"), "id", F.lit(LEAST_ITEMS).alias("weight"))
    most = most_different_bits(similar_percent)
    clusters = saved(_groups(connecting_links(in_bands, sketches, most)), "clusters")

    in_clusters = (clusters.join(one_each.select("id", "n_shingles"), "id")
                   .select(F.col("component").alias("group"), "id", F.greatest("n_shingles", F.lit(LEAST_ITEMS)).alias("weight")))
    wanted = (equal.join(clusters, F.col("set_id") == F.col("id"))
              .select("set_id", F.col("row.id").alias("row_id"), F.col("row.text_hash").alias("row_hash")))
    full_sets = saved(_identified(docs, id_column, text)
                      .join(wanted, (F.col("text_hash") == F.col("row_hash")) & F.col("id").eqNullSafe(F.col("row_id")))
                      .dropDuplicates(["set_id"])
                      .select(F.col("set_id").alias("id"), _shingle_array(words)("text").alias("items")),
                      "cluster-sets")
    groups = _groups(connecting_links(in_clusters, full_sets.join(sketches, "id"), most, similar_percent))

    linked = groups.select(F.col("id").alias("set_id"), "component")
    smallest = (equal.join(linked, "set_id").groupBy("component").agg(F.min("least_id").alias("component_id")))
    found = (equal.join(linked.join(smallest, "component"), "set_id", "left")
             .select("digest", F.coalesce("component_id", "least_id").alias("component_id")))
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (sets.select("id", "text_hash", "n_shingles", "digest").join(found, "digest", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept"), "text_hash"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                        **limits: int) -> DataFrame:
    """``docs`` with the documents that ``similar_sets`` keeps: of each group
    the one with the smallest id; all columns unchanged."""
    dropped = saved(similar_sets(docs, id_column, text, **limits).where("NOT kept")
                    .select(F.col(id_column).alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct(),
                    "near-copies")
    return docs.join(dropped, docs[id_column].eqNullSafe(dropped["dropped_id"])
                     & (F.xxhash64(docs[text]) == dropped["dropped_hash"]), "left_anti")


def _groups(pairs: DataFrame) -> DataFrame:
    """(id, component) of the linked ids."""
    return connected_components(pairs.select(F.explode(F.array("a", "b")).alias("id"),
                                             F.col("a").alias("key")))


def _shingle_array(words: int):
    @F.arrow_udf("array<long>")
    def items(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return items
