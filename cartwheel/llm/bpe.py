"""Byte-level BPE encoding and decoding against a file of ranked tokens.

A text is cut into pre-tokens by a pattern.  Pre-tokens that are tokens themselves are found with a
minimal perfect hash: one displacement per bucket sends every token to a slot of its own, so a
lookup reads one slot and compares its bytes.  The others start as single linked bytes, and a heap
of adjacent pairs joins the pair of lowest rank, leftmost first, until no pair is a token; a
pre-token of n bytes takes n log n steps, however long it is.

Null and empty texts have no ids.  Encoding depends on the row alone: repeated rows, ties and rows
of any length need nothing special, and existing columns of the output's name are replaced.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.tables import read_table

#: How a text is cut: contractions, then words, numbers and other signs with one leading blank, then white space.
#: ``\p{White_Space}`` is what the public encoder's ``\s`` matches.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded pre-tokens that a worker remembers; the table is emptied when full.
REMEMBERED = 400_000
_MASK = (1 << 64) - 1


class PerfectHash:
    """Maps each of n byte strings to a slot of its own in 0..n-1, with one integer per bucket."""

    def __init__(self, keys: list[bytes]):
        self.n = n = max(1, len(keys))
        self.buckets = n  # with fewer, the last buckets of several keys find few free slots, and the search takes long
        self.shift = [0] * self.buckets
        self.slots: list[bytes | None] = [None] * n
        by_bucket: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            by_bucket.setdefault(h % self.buckets, []).append((h, key))
        free = None
        for bucket, members in sorted(by_bucket.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:  # any free slot will do; it is named directly
                free = free or [i for i, key in enumerate(self.slots) if key is None]
                slot = free.pop()
                self.shift[bucket], self.slots[slot] = -slot - 1, members[0][1]
                continue
            d = 1
            while len(places := {self._place(h, d) for h, _ in members}) < len(members) or any(self.slots[p] is not None for p in places):
                d += 1
            self.shift[bucket] = d
            for h, key in members:
                self.slots[self._place(h, d)] = key

    def _place(self, h: int, d: int) -> int:
        return (((h ^ d * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & _MASK) >> 32) % self.n

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 if it is not one of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        slot = -d - 1 if d < 0 else self._place(h, d)
        return slot if self.slots[slot] == key else -1


class Codec:
    """Encoder and decoder for one rank file: lines of a base64 token and its rank."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.whole = PerfectHash(list(self.ranks))
        self.slot_rank = [self.ranks.get(key, -1) for key in self.whole.slots]
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Join linked bytes by rank."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        alive = [True] * n
        while heap:
            _, i, end = heapq.heappop(heap)
            mid = after[i]
            if not alive[i] or mid >= n or after[mid] != end:
                continue  # one of its halves has been joined to another neighbour
            alive[mid] = False
            after[i] = end
            if end < n:
                before[end] = i
                if (rank := ranks.get(piece[i:after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if i and (rank := ranks.get(piece[before[i]:end])) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:after[i]]])
            i = after[i]
        return tuple(out)

    def piece(self, text: str) -> tuple[int, ...]:
        if (ids := self.known.get(text)) is None:
            data = text.encode()
            slot = self.whole.slot(data)
            ids = (self.slot_rank[slot],) if slot >= 0 else self.merged(data)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(text) <= 64:
                self.known[text] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.piece, PATTERN.findall(text or ""))), np.int32)


@functools.lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes.  ``path`` is the file, or the folder that holds
    ``byte_bpe_50k.tiktoken``; by default the folder that TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, "byte_bpe_50k.tiktoken") if os.path.isdir(path) else path, "rb") as f:
        return f.read()


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of a text column, as ``array<int>``.  The rank file travels with the tasks; it is
    as large as the vocabulary, whatever the input.  Texts are encoded once, however many columns
    are derived from the ids."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        each = [codec.encode(t) for t in texts.to_pylist()]
        bounds = np.cumsum([0] + [len(x) for x in each], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(each) if each else np.zeros(0, np.int32)))

    # Spark copies a deterministic function into every expression that uses its column
    return ids.asNondeterministic()(text)


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that token ids stand for.  Null ids give null."""

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        taken = _codec(rank_file).tokens.take(lists.flatten())
        if isinstance(taken, pa.ChunkedArray):
            taken = taken.combine_chunks()
        ends = np.frombuffer(taken.buffers()[1], np.int32) if len(taken) else np.zeros(1, np.int32)
        counts = np.array(lists.value_lengths().fill_null(0), np.int64)
        bounds = ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
        valid = np.packbits(np.array(lists.is_valid()), bitorder="little") if lists.null_count else None
        return pa.Array.from_buffers(pa.binary(), len(lists), [valid if valid is None else pa.py_buffer(valid.tobytes()), pa.py_buffer(bounds.tobytes()), taken.buffers()[2] or pa.py_buffer(b"")])

    return data(ids)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` with the column ``token_ids``."""
    return docs.withColumn("token_ids", encode(F.coalesce("text", F.lit("")), rank_file))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return both as digests with the token count."""
    ranks = read_ranks()
    ids = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return ids.withColumn("decoded", decode("token_ids", ranks)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
