"""Token counts under a unigram piece vocabulary.

The count of a text is the number of pieces in its most probable segmentation.  Most pre-tokens
repeat, and different ones share beginnings, so each batch walks a trie of its distinct pre-tokens
depth first: the best forward score of a prefix is computed once for all pre-tokens that begin
with it, and the count is stored where a pre-token ends.  Texts then add up stored counts.

A pre-token is a run without ASCII white space, marked at its start.  A character outside the
vocabulary costs one piece for each of its bytes.  Equal scores go to fewer pieces.  Null, empty and
blank texts have no tokens; rows are independent of each other.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.words import portions, split_words
from cartwheel.tables import read_table

START = "▁"


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Log-probabilities of the pieces in a vocabulary file: its own scores if it is a unigram model.  The
    scores of a merge vocabulary only number its pieces; they get probabilities by Zipf's law over that order.
    ``path`` is the file or the folder that holds ``piece_bpe_32k.model``; by default the folder
    that TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    file = os.path.join(path, "piece_bpe_32k.model") if os.path.isdir(path) else path
    vocab = sentencepiece.SentencePieceProcessor(model_file=file)
    scores = {vocab.id_to_piece(i): vocab.get_score(i) for i in range(vocab.get_piece_size())
              if not (vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_byte(i))}
    if any(score != round(score) for score in scores.values()):
        return scores
    total = math.log(sum(1 / (r + 1) for r in range(len(scores))))
    return {piece: -math.log(r + 1) - total for r, piece in enumerate(scores)}


def terminal_counts(words: list[str], scores: dict[str, float]) -> list[int]:
    """The number of pieces of each word; ``words`` is sorted, so that it lists a trie depth first."""
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    best, out, last = [(0.0, 0)], [], ""
    for word in words:
        shared = 0
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            score, count = best[end - 1]
            top = (score + unknown * size, count - size)  # counts are negative: fewer pieces win ties
            for start in range(max(0, end - longest), end):
                if (piece := scores.get(word[start:end])) is not None:
                    score, count = best[start]
                    if (here := (score + piece, count - 1)) > top:
                        top = here
            best.append(top)
        out.append(-best[-1][1])
        last = word
    return out


def count_tokens(text: Column | str, scores: dict[str, float]) -> Column:
    """Tokens of a text column, as ``bigint``.  The vocabulary travels with the tasks."""

    @F.pandas_udf("bigint")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0, np.int64), *[of_portion(texts.iloc[rows]) for rows in portions(texts, 16 << 20)]]))

    def of_portion(texts: pd.Series) -> np.ndarray:
        words = split_words(texts, lower=False)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        spelled = [START + words.joined[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        order = sorted(range(len(spelled)), key=spelled.__getitem__)
        of = np.zeros(len(spelled), np.int64)
        of[order] = terminal_counts([spelled[i] for i in order], scores)
        sums = np.concatenate(([0], np.cumsum(of[which])))
        return sums[words.bounds[1:]] - sums[words.bounds[:-1]]

    return counts(text)


def document_token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and words of every document, to plan training budgets."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", count_tokens("text", read_pieces()).alias("n_tokens"))
