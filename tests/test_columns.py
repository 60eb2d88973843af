from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.columns import (
    canonical_type,
    full_name,
    int_in_text,
    percent_half_up,
    running_minutes,
    split_list,
)


def test_running_minutes_length_rule(spark):
    cases = [("120 min", 120), ("90 min", 90), ("9 min", None), ("1000 min", 0),
             ("1 Season", 0), ("2 Seasons", 0), (None, 0), ("95min", None), ("", None),
             (" 95 min", 95), ("-5 min", -5)]
    df = spark.createDataFrame(cases, "d string, want int")
    got = df.select("d", "want", running_minutes("d").alias("m")).collect()
    assert [(r.d, r.m) for r in got] == [(d, w) for d, w in cases]


def test_int_in_text(spark):
    cases = [(" 2019", 2019), ("2019.0", None), ("n/a", None), ("", None), (None, None),
             ("+7", 7), ("-12", -12), ("1e3", None), ("99999999999", None), ("20 19", None)]
    df = spark.createDataFrame(cases, "t string, want int")
    assert [(r.t, r.v) for r in df.select("t", int_in_text("t").alias("v")).collect()] == cases


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), ("Bo", None), (None, "Fox"), ("Cy", "O'Neil")],
                               "a string, b string")
    got = [r[0] for r in df.select(full_name("a", "b")).collect()]
    assert got == ["Ana Ruiz", None, None, "Cy O'Neil"]


def test_canonical_type(spark):
    df = spark.createDataFrame([("Movie",), (" movie",), ("TV SHOW\t",), ("tvshow",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(canonical_type("t")).collect()]
    assert got == ["Movie", "Movie", "TV Show", None, None]


def test_split_list_trims_and_drops_empty_pieces(spark):
    df = spark.createDataFrame([("A, B,,A , ",), ("Fiji\"",), ("",)], "c string")
    got = [r[0] for r in df.select(split_list("c")).collect()]
    assert got == [["A", "B"], ["Fiji\""], []]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_percent_half_up_matches_exact_fractions(spark, pairs):
    pairs = [(min(p, w), w) for p, w in pairs]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r[0] for r in df.select(percent_half_up("p", "w")).collect()]
    want = []
    for p, w in pairs:
        hundredths = Fraction(p * 10000, w) + Fraction(1, 2)
        want.append((hundredths.numerator // hundredths.denominator) / 100)
    assert got == want


def test_whitespace_matches_python(spark):
    from marquee.functions.columns import is_blank, strip_whitespace

    # Every code point Python treats as white space, plus a few that it does not.
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    texts = [spaces, "", " x ", spaces + "a b" + spaces, "​", "\x1c\x1dz"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strip_whitespace("t").alias("s"), is_blank("t").alias("b")).collect()
    assert [r.s for r in got] == [t.strip() for t in texts]
    assert [r.b for r in got] == [t.strip() == "" for t in texts]


def _py_int_in(text):
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(t)
    return value if -2**31 <= value < 2**31 else None


def _py_minutes(d):
    if d is None:
        return 0
    if len(d) == 7:
        return _py_int_in(d[:4])
    if len(d) < 7:
        return _py_int_in(d[:3])
    return 0


_texts = st.one_of(st.none(), st.text(alphabet=" 0123456789+-minSeasons.\t", max_size=10))


@settings(max_examples=25, deadline=None)
@given(st.lists(_texts, min_size=1, max_size=50))
def test_running_minutes_and_int_in_text_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = df.select(running_minutes("d").alias("m"), int_in_text("d").alias("i")).collect()
    assert [r.m for r in got] == [_py_minutes(t) for t in texts]
    assert [r.i for r in got] == [None if t is None else _py_int_in(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab ,\t 　", max_size=12), min_size=1, max_size=40))
def test_split_list_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(split_list("c")).collect()]
    want = [list(dict.fromkeys(p.strip() for p in t.split(",") if p.strip())) for t in texts]
    assert got == want


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    from marquee.functions.columns import UUID_V4_PATTERN, int_in_text

    row = spark.createDataFrame([("2019\n", "0a0a0a0a-0a0a-4a0a-8a0a-0a0a0a0a0a0a\n")], "y string, u string").select(
        int_in_text("y").alias("y"), F.col("u").rlike(UUID_V4_PATTERN).alias("u")).first()
    assert tuple(row) == (None, False)
