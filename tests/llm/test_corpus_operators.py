"""Each operator against a plain version of what it computes, on small tables
with null, empty, blank, repeated and long texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm import (
    byte_pair,
    chunk_recipes,
    content_region,
    near_copies,
    secret_findings,
    severity,
    source_mixing,
    url_decisions,
    weighted_fingerprint,
    word_language,
)

SCHEMA = "doc_id long, text string, lang string, source string, recipe string, label int"


def sentence(seed: int, n: int) -> str:
    words = random.Random(seed)
    return " ".join("".join(words.choices("abcdefghst", k=words.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 300)
    changed = base.split(" ")
    changed[150] = "other"
    return {1: base, 2: " ".join(changed), 3: base.replace(" ", "\n\t", 5), 4: None, 5: "", 6: " \n ", 7: "one two",
            8: "One  two", 9: sentence(2, 5000), 10: "é😀 'tis 12  3\n\n", 11: base.upper(), 12: "x" * 5000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use inside."""
    return spark.createDataFrame([(i, t, "aa", None if i == 7 else "s", "r", 1) for i, t in texts.items()], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_tokens_equal_the_library_and_decode_to_the_text(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    raw = byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = {t.encode("latin-1"): r for t, r in byte_pair.Vocabulary(raw).ranks.items()}
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = rows(byte_pair.token_digests(docs, raw))
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    encoder, pick = byte_pair.TextEncoder(raw), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "1", "==", "'s", "ing", "\x1c", "日本", "Z"]
    for _ in range(2000):
        text = "".join(pick.choice(parts) * pick.choice([1, 1, 2, 7]) for _ in range(pick.randint(0, 12)))
        assert list(memoryview(encoder.encode(text)).cast("i")) == library.encode_ordinary(text)


def test_ids_decode_by_rank_or_fail(spark):
    decode = byte_pair.decoder(spark, b"YQ== 0\nYg== 1\nYWI= 3\n")
    ids = spark.createDataFrame([([3, 0, 1],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(decode("ids")).collect()] == [b"abab", b"", None]
    for wrong in (-1, 4):
        with pytest.raises(Exception, match="out of bounds"):
            spark.createDataFrame([([0, wrong],)], "ids array<int>").select(decode("ids")).collect()


def test_exact_copies(docs, texts):
    plain = {i: re.sub("[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    got = rows(chunk_recipes.copy_groups(docs))
    for i, text in plain.items():
        same = [j for j, other in plain.items() if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(same), len(same), min(same) == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert chunk_recipes.without_copies(docs).columns == docs.columns
    assert {r.doc_id for r in chunk_recipes.without_copies(docs).collect()} == {i for i in got if got[i].kept}


def test_other_texts_under_the_id_of_a_copy_stay(spark):
    rows_ = [(1, "same"), (None, "same"), (None, "only here"), (2, "same"), (2, "other")]
    left = chunk_recipes.without_copies(spark.createDataFrame(rows_, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {(1, "same"), (None, "only here"), (2, "other")}


def test_hashes_that_two_contents_share_are_told_apart(spark):
    pair = spark.createDataFrame([("one",), ("two",)], "text string")
    hashes = [r[0] for r in pair.select(F.xxhash64("text")).collect()]
    found = pair.select(chunk_recipes.recipe(F.col("text"), hashes).alias("r")).collect()
    assert all(len(r.r[0].content) == 64 for r in found) and found[0].r != found[1].r


def test_near_copies_against_all_pairs(docs, texts):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b])):
                    group[a] = group[b] = min(group[a], group[b])
    got = rows(near_copies.similar_sets(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"),
                                     F.lit("x").alias("position"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source string, weight double")
    mix = source_mixing.mixed(many, weights=weights)
    sizes = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 5000) < 5 * 5000 ** 0.5 and abs(sizes[None] - 15000) < 5 * 15000 ** 0.5
    assert mix.exceptAll(source_mixing.mixed(many, weights=weights)).isEmpty()
    steps = spark.range(1).select(source_mixing.poisson_steps(F.lit(2.5)).alias("s")).first().s
    exact = [sum(math.exp(-2.5) * 2.5 ** j / math.factorial(j) for j in range(k + 1)) for k in range(10)]
    assert steps[:10] == pytest.approx(exact)


def test_fingerprints(docs, texts):
    got, ids = rows(weighted_fingerprint.edited_likeness(docs)), sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[1].fingerprint == got[11].fingerprint and got[4].fingerprint == got[5].fingerprint
    assert got[1].near_next > 0.6 and got[9].near_next == 0


def test_signatures_weigh_phrases_by_all_their_characters(spark, docs, texts):
    some = docs.unionByName(spark.createDataFrame([(20, "so it is. so  it is. So it is. no", "aa", "s", "r", 1)], SCHEMA))
    signed = weighted_fingerprint.signatures(some, ["doc_id"], "text", samples=8)
    word, space = r"[^ \t-\r]+", r"[ \t-\r]+"
    phrase = rf"{word}(?:{space}{word}){{0,7}}?(?<=[st.,;:!?])(?![^ \t-\r])|{word}(?:{space}{word}){{0,7}}"
    weights = [(i, p, n * len(p)) for i, t in {**texts, 20: "so it is. so  it is. So it is. no"}.items()
               for p, n in Counter(re.findall(phrase, (t or "").lower()) or [""]).items()]
    plain = (spark.createDataFrame(weights, "doc_id long, phrase string, size long").crossJoin(spark.range(8).selectExpr("int(id) AS k"))
             .groupBy("doc_id", "k").agg(F.min(weighted_fingerprint.pick(
                 F.xxhash64("phrase"), F.ln(F.greatest("size", F.lit(1)).cast("double")), F.col("k"))).alias("pick")))
    expected = {(r.doc_id, r.k): r.pick % (1 << 24) for r in plain.collect()}
    assert {(i, k): p for i, r in rows(signed).items() for k, p in enumerate(r.signature)} == expected


def test_signatures_keep_no_phrases_in_a_task(docs):
    """Every aggregate has one row for each text."""
    plan = weighted_fingerprint.signatures(docs, ["doc_id"], "text")._jdf.queryExecution().executedPlan().toString()
    assert {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)} == {"doc_id"}


def test_language_of_switching_texts():
    draw = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "wer", "ung"]}

    def words(language, n):
        return ["".join(draw.choices(syllables[language], k=3)) for _ in range(n)]

    model = word_language.fit([(language, words(language, 80)) for language in syllables for _ in range(20)])
    tagger = word_language.Tagger(model)
    profile = tagger.profile([" ".join(words("aa", 60) + words("bb", 20)), "12 !", "", " ".join(words("bb", 9))])
    assert profile[0][0] == pytest.approx(0.75, abs=0.03) and profile[3][1] > 0.9
    assert profile[1].sum() == profile[2].sum() == 0


def test_languages_of_documents(docs):
    got = rows(word_language.predicted(docs, word_language.trained(docs)))
    assert got[1].lang_pred == "aa" and {got[i].lang_pred for i in (4, 5, 6)} == {"und"}
    empty = docs.limit(0)
    assert word_language.predicted(empty, word_language.trained(empty)).count() == 0


def test_url_decisions(spark):
    urls = ["http://A.com/x", "http://a.org/1#t", "http://b.org/2", None, "no url", "http://sub.bad.net/es/1",
            "http://c.org/", "http://c.org", "http://bad.net/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("net", "/es/", "block"), ("bad.net", "/", "block"),
                                   ("bad.net", "/fr/", "allow")], "host string, path string, verdict string")
    links = spark.createDataFrame([("http://a.org/1", "http://bad.net/es/9"), ("http://b.org/2", "http://bad.net/es/9"),
                                   ("http://c.org", "http://bad.net/x"), ("http://c.org", "http://ok.com/")],
                                  "url string, alias string")
    got = rows(url_decisions.decided(pages, rules, links), "page_id")
    assert [(got[i].rule, got[i].verdict) for i in range(9)] == [
        ("com/", "allow"), (None, "block"), (None, "block"), (None, "allow"), (None, "allow"), ("bad.net/", "block"),
        (None, "allow"), (None, "allow"), ("bad.net/fr/", "allow")]
    assert (got[0].host, got[0].path, got[4].host) == ("a.com", "/x", "")
    page = spark.createDataFrame([("http://h.org/a", '<link rel="canonical" href="/b"><meta http-equiv=refresh '
                                   'content="0; url=http://x.org/">')], "url string, html string")
    assert {r.alias for r in url_decisions.declared_links(page).collect()} == {"http://h.org/b", "http://x.org/"}


def test_link_targets_are_resolved_against_their_page(spark):
    wanted = {"index.html": "http://h.org/a/index.html", "../x": "http://h.org/x", "?id=3": "http://h.org/a/b?id=3",
              "/r": "http://h.org/r", "//other.net/es/x": "http://other.net/es/x", "mailto:me": None,
              "https://x.org/?a=1&amp;b=2": "https://x.org/?a=1&b=2", "http://[bad": "http://[bad", "//[bad": None}
    forms = ['<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">']
    pages = [("http://h.org/a/b?q=1", form.format(target)) for target in wanted for form in forms]
    pages += [("s3://h/a/b", forms[0].format("c")), ("no url", forms[0].format("/c")),
              ("http://h.org/a", '<base href="/deep/">' + forms[0].format("d"))]
    got = url_decisions.declared_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.alias for r in got) == sorted(
        [full for full in wanted.values() if full] * 2 + ["s3://h/a/c", "http://h.org/deep/d"])
    page = spark.createDataFrame([(1, "http://h.org/a", forms[0].format("//other.net/es/x"))],
                                 "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    assert url_decisions.decided(page, rules, url_decisions.declared_links(page)).first().verdict == "block"


def test_main_text(spark):
    page = ('<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><a>menu one</a></nav>'
            '<div class="ad">buy this now please</div><{0}><h1>Head &amp; all</h1><p>First  part<br>more'
            '<p>Second <b>bold</b> part of it<aside>not this</aside></{0}><div id="comments"><p>I like it a lot</div>'
            '<footer>end words here</footer></body></html>')
    pages = spark.createDataFrame([(page.format("article"),)] * 3 + [(page.format("div"),), (None,), ("",)], "html string")
    found = content_region.extracted(pages, content_region.learned_weights(pages)).collect()
    wanted = "Head & all\nFirst part more\nSecond bold part of it"
    assert [r.text for r in found] == [wanted] * 4 + ["", ""]


def test_long_adverts_and_telling_ids_cut_nothing_off(spark):
    menu = "<nav>" + "<a>menu words</a>" * 20 + "</nav>"
    page = (f'<html><body>{menu}<article><h1>Head</h1><p>Before the box</p>{{}}<p>After the box</p></article>'
            f'<div class="comments">{"I like it " * 20}</div></body></html>')
    box = f'<div class="advert"><p>{"buy this " * 60}</p></div>'
    pages = spark.createDataFrame([(page.format("<p>and so on</p>"),)] * 20 + [
        (page.format(box),), (page.format('<h2 id="related-work">Related <b class="share">work</b></h2>'),)], "html string")
    found = [r.text for r in content_region.extracted(pages, content_region.learned_weights(pages)).collect()]
    assert found[-2:] == ["Head\nBefore the box\nAfter the box", "Head\nBefore the box\nRelated work\nAfter the box"]
    plain = {"text": 13.0, "aside": -10.0, "div": -8.0}
    assert content_region.main_text(f"<p>one two three{box}<p>four five six", plain) == "one two three\nfour five six"


def test_severity_rises_with_insults():
    draw = random.Random(5)
    plain = [f"w{c}" for c in "abcdefghijklmnop"]

    def text(insults):  # made-up insults
        return severity.word_counts(" ".join(draw.choices(plain, k=40) + draw.choices(["dolt", "oaf"], k=insults)))

    labelled = [(n > 0, 40 + n, text(n)) for n in [0] * 300 + [1, 3, 9] * 30]
    model = severity.fit(severity.graded(labelled))
    levels = [model.expected(text(n)) for n in (0, 2, 12)]
    assert levels[0] < 0.5 < levels[1] < levels[2]
    assert model.expected(severity.word_counts(None)) == 0


def test_secret_scan(spark):
    draw = random.Random(7)

    def key(n):  # made-up credentials
        return "".join(draw.choices("0123456789abcdef", k=n))

    rows_ = [(i, f"text before password={key(18)} and after", None) for i in range(40)]
    rows_ += [(i, f"write to some.person{i}@mail.example.com or call 004912345{i:05d} now", "s") for i in range(40, 80)]
    rows_ += [(80, None, None), (81, "", "s"), (82, f'token = "{key(40)}"', "s")]
    got = secret_findings.scanned(spark.createDataFrame(rows_, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.secret} == {*range(40), 82}
    assert {r.doc_id for r in got if not r.secret} == set(range(40, 80))


def test_long_tokens_and_assigned_passwords_are_found(spark):
    draw = random.Random(8)

    def key(n):  # made-up credentials
        return "".join(draw.choices("0123456789abcdef", k=n))

    values = {100: "eyJ" + key(700), 101: "correct-horse!", 102: "ab!cd$ef%gh", 103: "hunter$", 104: key(9)}
    rows_ = [(i, f"text before password={key(18)} and after", "s") for i in range(40)]
    rows_ += [(i, f"write to some.person{i}@mail.example.com or call 004912345{i:05d} now", "s") for i in range(40, 80)]
    rows_ += [(i, f'password = "{value}"', "s") for i, value in values.items()] + [(105, "the token is here", "s")]
    got = secret_findings.scanned(spark.createDataFrame(rows_, "doc_id long, text string, source string"))
    assert {r.doc_id: r.value_sha256 for r in got.where("secret AND doc_id >= 100").collect()} == {
        i: hashlib.sha256(value.encode()).hexdigest() for i, value in values.items()}


def test_findings_of_both_labels_teach_whatever_comes_first(spark):
    found = spark.range(3000, numPartitions=4).select("id", (F.col("id") >= 2900).cast("double").alias("label"), *[
        (F.col("id") >= 2900).cast("double").alias(name) for name in secret_findings.FEATURES])
    model = secret_findings.trained(found, most=200)
    assert [r.secret for r in secret_findings.judged(found.where("id IN (5, 2950)"), model).orderBy("id").collect()] == [
        False, True]
    assert model.featureImportances.numNonzeros() > 0


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("s").alias("steps"),
                                   F.lit("d").alias("draw"), F.lit("r").alias("rate_source"), F.lit("x").alias("doc"))
    mix = source_mixing.mixed(docs)
    assert mix.columns == [*docs.columns, "copy", "position"]
    assert mix.select("steps", "draw", "rate_source", "doc").distinct().collect() == [("s", "d", "r", "x")]
    assert source_mixing.mixed(docs.limit(0)).count() == 0


def test_secret_scan_of_one_label_and_short_values(spark):
    # Passwords made up for the test.
    rows_ = [(i, f"password = {hashlib.sha256(str(i).encode()).hexdigest()[:24]}", None) for i in range(30)]
    rows_ += [(99, "secret: k0z", "notes"), (100, None, None), (101, "", "notes")]
    got = secret_findings.scanned(spark.createDataFrame(rows_, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.secret} >= set(range(30)) and {r.doc_id for r in got} == {*range(30), 99}
    assert {r.masked for r in got if r.doc_id == 99} == {"..."}
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert secret_findings.scanned(none).count() == 0
