"""Token alignment against a plain version that marks every byte."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm import token_alignment

TEXTS = ["The cat's 3 hats, unbelievably", "The cat sat.\nOn  the mat ", None, "", " ", "the <|endoftext|> <s> token",
         "a ▁ b", "日本語のテキスト és naïve 😀", "x" * 3000, "-=" * 900, " leading", "The cat's 3 hats, unbelievably", "\x00 ﻿",
         "The cat sat on the mat ", "mat ", "mat\n "]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json")) as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_groups(text, vocabularies):
    """Groups of ids by walking over both token lists byte by byte."""
    a_library, b_library = Tokenizer.from_str(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    a_library.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    if not text:
        return []
    a = [(i, bytes(letters[c] for c in a_library.id_to_token(i)))
         for i in a_library.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, b_library.id_to_piece(i)) for i in b_library.encode(text)]
    b = [(i, bytes.fromhex(p[3:5]) if b_library.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
        return []
    groups, seen = [], [0, 0]
    for _ in range(len(a) + len(b)):
        if not a and not b:
            break
        if seen[0] == seen[1]:
            groups.append(([], []))
        side = 0 if seen[0] <= seen[1] else 1
        token, held = (a, b)[side].pop(0)
        groups[-1][side].append(token)
        seen[side] += len(held)
    return groups


def test_every_link_counts_in_the_corpus(spark, vocabularies):
    """Texts are made up: repeats, white space, signs that decode to others, other scripts."""
    docs = spark.createDataFrame([(i, t, 1, "b") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], 1, "b")],
                                 "doc_id long, text string, pair int, block string")
    groups = {i: plain_groups(t, vocabularies) for i, t in [*enumerate(TEXTS), (None, TEXTS[0])]}
    links = {i: Counter((a, b) for g in found for a in g[0] for b in g[1]) for i, found in groups.items()}
    support = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (a, _), n in support.items():
        most[a] = max(n, most.get(a, 0))
    got = {r.doc_id: r for r in token_alignment.link_support(docs, *vocabularies).collect()}
    assert got.keys() == groups.keys()
    for i, found in groups.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert got[i].asDict() == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in found), "n_b": sum(len(b) for _, b in found),
            "n_groups": len(found), "n_links": links[i].total(),
            "n_best": sum(n for (a, b), n in links[i].items() if support[a, b] == most[a]),
            "count_sum": sum(n * support[pair] for pair, n in links[i].items()),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if found else ""}, TEXTS[i or 0]
    assert not groups[6] and groups[8]


def test_groups_slice_both_id_lists(spark, vocabularies):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in token_alignment.aligned(docs, *vocabularies).collect():
        a_from, b_from = [0, *row.a_ends], [0, *row.b_ends]
        assert [(row.a_ids[a:c], row.b_ids[b:d]) for a, b, c, d in zip(a_from, b_from, row.a_ends, row.b_ends, strict=False)
                ] == plain_groups(TEXTS[row.doc_id], vocabularies)


def test_a_text_is_encoded_in_one_call(vocabularies, monkeypatch):
    both, calls = token_alignment.TwoTokenizers(*vocabularies), []
    encode = both.b.encode
    monkeypatch.setattr(both.b, "encode", lambda text, **how: calls.append(text) or encode(text, **how))
    assert both.encode("many words that no earlier text had")
    assert calls == ["many words that no earlier text had"]


def test_galloping_finds_all_common_ends():
    draw = np.random.default_rng(5)
    for size in (1, 3, 50, 400):
        short, long = (sorted({*draw.integers(0, 3000, n).tolist(), 3000}) for n in (size, 4 * size))
        in_short, in_long = token_alignment.common_ends(short, long)
        assert [short[i] for i in in_short] == [long[i] for i in in_long] == sorted(set(short) & set(long))


def test_a_large_group_is_counted_by_distinct_ids():
    a, b = np.array([1, 2] * 100, np.int32), np.array([7, 8, 7, 9] * 40, np.int32)
    whole = token_alignment.Alignment(a, b, np.array([0]), np.array([200]), np.array([0]), np.array([160]))
    expected = Counter((x << 32) + y for x in a.tolist() for y in b.tolist())
    assert whole.sizes().sum() > token_alignment.LARGE_GROUP
    assert dict(zip(*(v.tolist() for v in whole.pairs()), strict=True)) == expected


def test_no_documents(spark, vocabularies):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert token_alignment.link_support(none, *vocabularies).collect() == []
