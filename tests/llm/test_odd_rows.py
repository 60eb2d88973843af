"""Repeated and null ids, broken markup and labels that are partly wrong. All rows are made up."""

import os
import random

import pytest

import corpus_pipeline
from marquee.llm import content_region, near_copies, severity, url_decisions

WEIGHTS = {"text": 1.0, "aside": -1.0, "p": -0.1, "div": -0.1}


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def repeated(spark):
    """Id 5 has two texts, of which one is a near copy of 1; null ids have one text of their own and a near copy."""
    rows = [(1, prose(1)), (5, f"{prose(1)} more"), (5, prose(2)), (None, prose(3)), (None, f"{prose(2)} more"), (9, "12 !"),
            (9, prose(4)), (None, None), (7, prose(5)), (7, prose(5))]
    return spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")


def test_every_text_of_an_id_is_compared(repeated):
    got = {(r.doc_id, r.n_shingles > 0, r.component_id, r.kept) for r in near_copies.similar_sets(repeated).collect()}
    assert {(1, True, 1, True), (5, True, 1, False), (5, True, 5, True), (None, True, 5, False), (None, True, None, True),
            (None, False, None, True)} <= got


def test_stages_decide_by_id_and_text(spark, repeated):
    def texts(df):
        return sorted((r.doc_id or 0, r.text or "") for r in df.collect())

    every = texts(repeated)
    named = texts(corpus_pipeline.known_language(spark, repeated, ""))
    assert named == [row for row in every if row[1] not in ("", "12 !")]
    distinct = corpus_pipeline.without_copies(spark, repeated, "")
    assert distinct.columns == repeated.columns
    assert texts(distinct) == sorted(set(every))
    left = texts(corpus_pipeline.without_near_copies(spark, repeated, ""))
    assert left == [row for row in every if row not in ((5, f"{prose(1)} more"), (0, f"{prose(2)} more"))]
    assert {r[0] for r in texts(corpus_pipeline.mixed_sources(spark, repeated, ""))} <= {r[0] for r in every}
    if "TOKENIZER_DIR" in os.environ:
        assert all(bool(r.token_ids) == bool(r.text) for r in corpus_pipeline.token_ids(spark, repeated, "").collect())


def test_long_and_open_tags_give_a_verdict(spark):
    long = "a" * 100_000
    pages = spark.createDataFrame([
        (1, "http://x.org/1", f"<meta content={long}>"), (2, "http://x.org/2", f"<meta content={long}"),
        (3, "http://x.org/a?utm_source=1&b=2", ""), (4, "http://x.org/a?b=2&gclid=7", ""), (5, "http://x.org/a?gclid=7", "")],
        "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    found = url_decisions.decided(pages, rules, url_decisions.declared_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == dict.fromkeys(range(1, 6), "allow")
    plain = pages.select("page_id", url_decisions.plain_form(pages.url).alias("plain")).collect()
    assert {r.page_id: r.plain for r in plain if r.page_id > 2} == {
        3: "http://x.org/a?b=2", 4: "http://x.org/a?b=2", 5: "http://x.org/a"}


@pytest.mark.parametrize("tag", ['<p title="5" wide">', "<p data-x=it's>", '<p title = "a > b">', "<p title='>'>", '<p a="1"b=\'2\'>'])
def test_stray_quotes_lose_no_text(tag):
    page = f"<div>{tag}First words here.</p><p>It's the second.</p><p>Third \"one\" ends.</p></div>"
    assert content_region.main_text(page, WEIGHTS) == "First words here.\nIt's the second.\nThird \"one\" ends."


def test_severity_learns_beginnings_in_spite_of_wrong_labels(spark):
    """One label in ten is wrong; insults begin alike and mostly never occur twice."""
    draw, rows = random.Random(7), []
    for i in range(900):
        toxic = i % 3 == 0
        insults = [f"grubol{''.join(draw.choices('aeiou', k=5))}" for _ in range(3 * toxic)]
        rows.append((i, " ".join([prose(i, 30), *insults]), int(toxic != (i % 10 == 0)), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, true_label boolean")
    model = severity.trained(docs.where("doc_id < 600"), docs.select("doc_id", "toxic"))
    found = {r.doc_id: r for r in severity.rated(docs, model).collect()}
    right = [found[i].toxic == truth for i, _, _, truth in rows if i >= 600]
    assert sum(right) / len(right) > 0.95
    assert severity.rated(docs.where("false"), model).collect() == []
    assert severity.trained(docs.where("false"), docs.where("false")).weights == {}


def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch):
    """Blocks of ten texts: a chain in which only neighbours are linked, a group
    of variants of one text, and texts of their own."""
    monkeypatch.setattr(near_copies, "BLOCK_ITEMS", 10 * near_copies.LEAST_ITEMS)
    words, base = prose(1, 700).split(), prose(2, 120).split()
    texts = [" ".join(words[3 * i:3 * i + 60]) for i in range(90)]
    texts += [" ".join([*base[:i], f"changed{i}", *base[i + 1:]]) for i in range(60)]
    texts += [prose(100 + i, 40) for i in range(20)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.similar_sets(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert len(set(group)) < 60
