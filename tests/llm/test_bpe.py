"""BPE ids against the public encoder, and exact round trips."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken
from tests.helpers import data_dir

from cartwheel.llm import bpe

# made up for the test: scripts, signs, controls, long runs
TEXTS = ["", None, "Hello world, it's 2024!", "  lead\n\n\ttail  ", "naïve Größe ñandú 你好 мир", "a" * 5000,
         "x\x1cy\x1f z  q\x85", "🙂🙃 zwj👩‍👩‍👧", "'s 't 'LL", "<|endoftext|>", "\x00\x01", "thanedble " * 300, "Hello world, it's 2024!"]


@pytest.fixture(scope="module")
def public():
    ranks = bpe.Codec(bpe.read_ranks()).ranks
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_encoder(spark, public):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    got = bpe.encode_documents(rows, bpe.read_ranks()).withColumn("back", bpe.decode("token_ids", bpe.read_ranks())).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert r.token_ids == public.encode_ordinary(r.text or ""), r.text
        assert bytes(r.back) == (r.text or "").encode()


def test_digests_of_a_folder(spark, public):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = bpe.token_digests_job(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = public.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_each_text_is_encoded_once(spark, capsys):
    bpe.token_digests_job(spark, data_dir("sf0.001")).explain()
    assert capsys.readouterr().out.count("ids(coalesce(text") == 1


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(empty, bpe.read_ranks()).collect() == []


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = [f"k{i}".encode() for i in range(3001)]
    table = bpe.PerfectHash(keys)
    assert sorted(table.slot(k) for k in keys) == list(range(3001))
    assert table.slot(b"other") == -1
