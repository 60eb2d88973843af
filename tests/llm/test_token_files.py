"""Token files against the library's ids and plain searches."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import token_files
from marquee.session import new_run_dir

TEXTS = ["It's THE end, isn't it? 42", "", None, "日本語 Ünïcode ΑΣ ς", "a\tb\x1cc  d\n", "<|endoftext|>x <|STARTOFTEXT|>",
         "İstanbul Ⱥ K", "é ̸= x\xa0y\x85z ª² ½", "word " * 5000, "It's THE end, isn't it? 42"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def ids_of(tokenizer_json, text):
    return [*Tokenizer.from_str(tokenizer_json).encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("shard_tokens", [3, 1 << 20])
def test_files_give_back_all_ids_in_order(spark, tokenizer_json, shard_tokens):
    rows = [(10 - i, t, "x", 5) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 5), (4, "again", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, part int").repartition(3)
    files = token_files.write_token_files(docs, tokenizer_json, new_run_dir(spark, "token-files"), 2,
                                          shard_tokens=shard_tokens)
    got = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    start = 0
    for r in got:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert ids in [ids_of(tokenizer_json, text) for i, text, *_ in rows if i == r.doc_id]
        start += len(ids)
    assert files.count() > 3 if shard_tokens == 3 else files.count() <= 12


def test_no_documents_give_no_files(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id string, text string")
    files = token_files.write_token_files(docs, tokenizer_json, new_run_dir(spark, "token-files"), 2)
    assert token_files.read_token_files(spark, files, "string").collect() == []


@pytest.mark.parametrize(("size", "kinds"), [(1, 1), (5, 2), (65536, 3), (140_001, 49_000)])
def test_a_file_answers_without_being_unpacked(tmp_path, size, kinds):
    draw = np.random.default_rng(size)
    ids = draw.integers(0, kinds, size).astype(np.uint32)
    path = tmp_path / "a.tokens"
    path.write_bytes(b"".join(token_files.packed_file(ids, pa.array(["only"]), [size])))
    with token_files.TokenFile(str(path)) as found:
        assert (found.all_tokens() == ids).all()
        for at in draw.integers(0, size, 20).tolist():
            token, (start, stop) = int(ids[at]), sorted(draw.integers(0, size + 1, 2).tolist())
            places = np.flatnonzero(ids == token)
            assert found.token(at) == token
            assert found.count(token) == len(places)
            assert found.count(token, start, stop) == ((places >= start) & (places < stop)).sum()
            nth = int(draw.integers(0, len(places)))
            assert found.locate(token, nth) == places[nth]
        assert found.count(1 << 30) == 0
        with pytest.raises(IndexError):
            found.locate(int(ids[0]), size)
