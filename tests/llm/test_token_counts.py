"""Token counts against a plain search over all segmentations of one word at a time."""

from __future__ import annotations

import math

import pytest
import sentencepiece

from cartwheel.llm import token_counts


def plain_count(text, scores):
    total, unknown = 0, min(scores.values()) - 10
    for word in (text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" "):
        if word:
            word = token_counts.START + word
            best = [(0.0, 0)]
            for e in range(1, len(word) + 1):
                size = len(word[e - 1].encode())
                options = [(best[e - 1][0] + unknown * size, best[e - 1][1] - size)]
                options += [(best[s][0] + scores[word[s:e]], best[s][1] - 1) for s in range(e) if word[s:e] in scores]
                best.append(max(options))
            total -= best[-1][1]
    return total


def test_counts_equal_a_plain_search(spark):
    scores = token_counts.read_pieces()
    # made up for the test
    texts = ["", None, "  \n", "the theme then the", "The the THE", "größe 你好 🙂", "x" * 3000, "the theme then the", "a b\x1cc", "unhappiness " * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows.select("doc_id", token_counts.count_tokens("text", scores).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {i: plain_count(t, scores) for i, t in enumerate(texts)}
    assert rows.limit(0).select(token_counts.count_tokens("text", scores)).collect() == []


def test_a_unigram_model_gives_its_own_counts(spark, scratch_dir):
    """Against the segmentation of the model's own library, for a small vocabulary made up for the test."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    shares = {"▁": 5, "▁un": 3, "▁the": 9, "me": 2, "▁theme": 0.05, "happi": 1, "ness": 2, "happiness": 0.1, "n": 1, "s": 2, "es": 1.5, "▁t": 1} | {c: 0.5 for c in "abehimptu"}
    proto.pieces.add(piece="<unk>", score=0, type=2)
    for piece, share in shares.items():
        proto.pieces.add(piece=piece, score=math.log(share / sum(shares.values())), type=1)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    path = f"{scratch_dir}/unigram.model"
    with open(path, "wb") as file:
        file.write(proto.SerializeToString())
    texts = ["the theme", "unhappiness", "then themes happen", "a the unhappi ness", "the the the"]
    scores, known = token_counts.read_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", token_counts.count_tokens("text", scores).alias("n")).collect()
    assert {r.text: r.n for r in got} == {t: len(known.encode(t)) for t in texts}
