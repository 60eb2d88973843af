"""Fingerprints by consistent weighted sampling.

A text is a set of phrases, each weighted by the characters that it covers in
all. Each of several samples picks one pair of a phrase and a weight level.
For sample k, the phrase's hash gives two numbers r and c of the gamma
distribution with shape 2 and one number b of [0, 1). With weight w the level
is t = floor(ln w / r + b), and the phrase with the smallest
ln c - r (t + 1 - b) is picked. Two texts pick the same pair with a
probability equal to the generalised Jaccard similarity of their weights: the
sum of the smaller ones over the sum of the larger ones. So the share of equal
samples estimates it.

Phrases end where their own content says so, hence an edit changes the phrases
around it only.

Only Spark's own functions are used. Phrases are counted in the text's own row
and sampled in the partition that holds it; no shuffle moves them, and a task
keeps the picks of its texts, not their phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
SAMPLED_IDS = 20  # ids that the driver gets for each block of documents

# Up to eight words, ending at the first one that ends in s, t or punctuation.
# In a blank text, the empty string at its start.
WORD, SPACE = r"[^\x20\x09-\x0D]++", r"[\x20\x09-\x0D]++"
PHRASE = rf"{WORD}(?:{SPACE}{WORD}){{0,7}}?(?<=[st.,;:!?])|{WORD}(?:{SPACE}{WORD}){{0,7}}|\A(?=(?:{SPACE})?\z)"


def phrases(text: Column) -> Column:
    """The text's phrases in lower case. A blank text has one empty phrase."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(PHRASE), F.lit(0))


def fraction(bits: Column, from_bit: int) -> Column:
    """31 of 64 bits as a number between 0 and 1, neither included."""
    part = F.shiftrightunsigned(bits, from_bit).bitwiseAND(F.lit((1 << 31) - 1))
    return (part.cast("double") + 0.5) * F.lit(2.0 ** -31)


def pick(phrase: Column, log_weight: Column, sample: Column) -> Column:
    """What a sample makes of a phrase: its rank in the upper 40 bits, so that
    the smallest number is the pick, and the pair's hash in the lower 24."""
    one = F.xxhash64(phrase, sample)
    two = F.xxhash64(one)
    r = -F.ln(fraction(one, 0) * fraction(one, 32))
    log_c = F.ln(-F.ln(fraction(two, 0) * fraction(two, 32)))
    b = fraction(F.xxhash64(two), 0)
    level = F.floor(log_weight / r + b)
    rank = log_c - r * (level + 1 - b)
    scaled = ((F.greatest(rank, F.lit(-1000.0)) + 1000) * F.lit(2.0 ** 28)).cast("long")
    pair = F.xxhash64(phrase, level).bitwiseAND(F.lit((1 << 24) - 1))
    return F.shiftleft(scaled, 24).bitwiseOR(pair)


def signatures(texts: DataFrame, keys: list[str], text: str, samples: int = SAMPLES) -> DataFrame:
    """(keys, ``signature``): the picks of each text, an array of 24-bit
    numbers. The keys tell the rows of ``texts`` apart. If ``texts`` is
    partitioned by some of them, nothing is shuffled."""
    # Equal phrases stand next to each other in the sorted array: a run's length is their number.
    hashed = texts.select(*keys, F.sort_array(F.transform(phrases(F.col(text)), lambda p: F.struct(
        F.xxhash64(p).alias("phrase"), F.length(p).alias("size")))).alias("found"))
    runs = hashed.select("*", F.expr(
        "filter(transform(found, (p, i) -> IF(i > 0 AND p.phrase = get(found, i - 1).phrase, NULL, i)),"
        " i -> i IS NOT NULL)").alias("starts"))
    counted = runs.select(*keys, F.expr(
        "inline(transform(starts, (at, i) -> struct(found[at].phrase AS phrase,"
        " found[at].size * (coalesce(get(starts, i + 1), size(found)) - at) AS size)))"))
    weighted = counted.select(*keys, "phrase", F.ln(F.greatest("size", F.lit(1)).cast("double")).alias("weight"))
    # One column for each sample: a text's picks are one row of fixed width, updated in place.
    picks = [F.min(pick(F.col("phrase"), F.col("weight"), F.lit(k))) for k in range(samples)]
    return weighted.groupBy(*keys).agg(F.array(
        *(p.bitwiseAND(F.lit((1 << 24) - 1)).cast("int") for p in picks)).alias("signature"))


def as_text(signature: Column) -> Column:
    """Six hexadecimal digits for each sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(a)


def in_id_blocks(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Documents in blocks of neighbouring ids, each followed by the next one.

    Returns (block, place, id, text, next_text, guest), partitioned by block.
    The first document of a block also stands at the end of the block before
    it, as a guest; that of the first block at the end of the last. Blocks
    are bounded by ids that a hash chose, of which the driver gets a fixed
    number for each shuffle partition.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    ids = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(lowest)).alias("at"))
    known = ids.agg(F.count("*").alias("n"), F.min("at").alias("first")).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, known.n // (parts * SAMPLED_IDS))
    chosen = sorted({row["at"] for row in ids.where(F.pmod(F.xxhash64("at"), F.lit(every)) == 0).distinct().collect()})
    starts = [b for b in chosen[SAMPLED_IDS::SAMPLED_IDS] if b != known.first]

    bounds = F.lit(starts) if starts else F.array().cast("array<long>")
    block = F.size(F.filter(bounds, lambda b: b <= F.col("at")))
    own = F.struct(block.alias("block"), F.lit(False).alias("guest"), F.lit(0).alias("turn"))
    before = F.struct((block - 1).alias("block"), F.lit(True).alias("guest"), F.lit(1).alias("turn"))
    last = F.struct(F.lit(len(starts)).alias("block"), F.lit(True).alias("guest"), F.lit(1).alias("turn"))
    places = F.concat(F.array(own), F.when(F.array_contains(bounds, F.col("at")), F.array(before))
                      .when(F.col("at") == F.lit(known.first), F.array(last)).otherwise(F.array().cast(
                          "array<struct<block: int, guest: boolean, turn: int>>")))
    placed = (docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(lowest)).alias("at"),
                          F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .select("*", F.inline(places)).repartition("block"))
    # With the id in it, all that is made of these rows needs the same columns, so Spark shuffles the texts once.
    order = Window.partitionBy("block").orderBy("turn", "at", "id", F.xxhash64("text"))
    return placed.select("block", F.row_number().over(order).alias("place"), "id", "text",
                         F.lead("text").over(order).alias("next_text"), "guest")


def edited_likeness(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    samples: int = SAMPLES) -> DataFrame:
    """How a fingerprint stands an edit: every text against a half-replaced one.

    The edited text has its last floor(n / 2) of n characters replaced by the
    first as many of the next document in the order of ids, or all if it has
    fewer; the first document follows the last. Returns per row: the id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited text's
    fingerprint and to the next document's.

    Null texts count as empty. Blank texts are alike. A null id comes first;
    rows that repeat an id follow each other in an order that their texts fix.
    """
    placed = in_id_blocks(docs, id_column, text)
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.length("text") - half)
    edited = F.concat(kept, F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = placed.select("block", "place", "id", "guest", "text", edited.alias("edited"))

    def version(number: int, column: str) -> Column:
        return F.struct(F.lit(number).alias("version"), F.col(column).alias("text"))

    sides = both.select("block", "place", F.inline(F.when(F.col("guest"), F.array(version(0, "text")))
                                                   .otherwise(F.array(version(0, "text"), version(1, "edited")))))
    signed = signatures(sides, ["block", "place", "version"], "text", samples)
    by_document = signed.groupBy("block", "place").agg(
        F.max(F.when(F.col("version") == 0, F.col("signature"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("signature"))).alias("edited"))
    following = F.lead("own").over(Window.partitionBy("block").orderBy("place"))
    compared = by_document.select("block", "place", "own", "edited", following.alias("next"))
    facts = (both.where("NOT guest").select("block", "place", "id", F.length("text").cast("long").alias("n_chars"),
                                            F.sha2("edited", 256).alias("edited_sha256")))
    return facts.join(compared, ["block", "place"]).select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
