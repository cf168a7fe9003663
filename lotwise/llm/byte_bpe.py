"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text falls into pre-tokens by the vocabulary's split pattern.  A pre-token that
is itself in the vocabulary is resolved by a minimal perfect hash: one slot, one
comparison.  Any other is merged from its bytes, which form a linked list whose
possible merges wait in a heap by rank.

Token ids are kept packed, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How rank files of this kind split a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Encoded pre-tokens in each of a worker's two memos.  When the newer is full it becomes
#: the older, whose tokens move up again as they recur.
MEMO_TOKENS = 250_000
#: Rows of which a task returns the results at once.
PART_ROWS = 500


class PerfectHash:
    """Minimal perfect hash of a fixed key set: n keys, n slots.

    Keys fall into buckets.  Each bucket of several keys has a displacement that
    sends all its keys to free slots; a bucket of one key names its slot.
    """

    def __init__(self, values: dict[bytes, int]):
        self.n = len(values)
        self.buckets = max(1, self.n // 2)
        self.moves = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.n
        self.values = [0] * self.n
        parts: dict[int, list[tuple[int, bytes]]] = {}
        for key in values:
            h = xxhash.xxh3_64_intdigest(key)
            parts.setdefault(h % self.buckets, []).append((h, key))
        free = self.n - 1
        for bucket, members in sorted(parts.items(), key=lambda p: (-len(p[1]), p[0])):
            if len(members) == 1:
                while self.keys[free] is not None:
                    free -= 1
                self.moves[bucket], slots = -free - 1, [free]
            else:
                move = 0
                while True:
                    slots = [self._slot(h, move) for h, _ in members]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    move += 1
                self.moves[bucket] = move
            for slot, (_, key) in zip(slots, members):
                self.keys[slot], self.values[slot] = key, values[key]

    def _slot(self, h: int, move: int) -> int:
        if move < 0:
            return -move - 1
        return ((h ^ (move * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 24 & 0xFFFFFFFFFF) % self.n

    def get(self, key: bytes) -> int | None:
        if not self.n:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        slot = self._slot(h, self.moves[h % self.buckets])
        return self.values[slot] if self.keys[slot] == key else None


class BytePairEncoder:
    """Encoder and decoder of one rank table, which must hold every single byte it meets."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.table = PerfectHash(ranks)
        self.tokens = {i: t for t, i in ranks.items()}
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.find = regex.compile(pattern).findall

    def __reduce__(self):
        return BytePairEncoder, (self.ranks, self.pattern)

    def merge(self, token: bytes) -> list[int]:
        """Ids of a pre-token: always the lowest-ranked adjacent pair merges, leftmost first."""
        ranks, n = self.ranks, len(token)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(token[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            j = after[i]
            if not j or j >= n or after[j] != end:
                continue  # one of the two parts has merged meanwhile
            after[i], after[j] = end, 0
            if end < n:
                before[end] = i
                if (r := ranks.get(token[i:after[end]])) is not None:
                    heapq.heappush(heap, (r, i, after[end]))
            if (p := before[i]) >= 0 and (r := ranks.get(token[p:end])) is not None:
                heapq.heappush(heap, (r, p, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[token[i:after[i]]])
            i = after[i]
        return ids

    def _piece(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            token = piece.encode("utf-8", "surrogatepass")
            known = self.table.get(token)
            ids = [known] if known is not None else self.merge(token)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self.memo) >= MEMO_TOKENS:
                self.older, self.memo = self.memo, {}
            self.memo[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        memo, piece = self.memo, self._piece
        found = []
        for p in self.find(text):
            packed = memo.get(p)
            if packed is None:
                packed = piece(p)
                memo = self.memo
            found.append(packed)
        return b"".join(found)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Column functions of one vocabulary, whose bounded table is sent to every executor."""

    def __init__(self, spark: SparkSession, rank_file: str):
        shared = spark.sparkContext.broadcast(BytePairEncoder(read_ranks(rank_file)))

        def each(change):
            # Results leave in small parts, since ids take more room than their text.
            def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                for batch in batches:
                    for at in range(0, len(batch), PART_ROWS):
                        yield pa.array([change(shared.value, v.as_py()) if v.is_valid else b""
                                        for v in batch.slice(at, PART_ROWS)], pa.binary())
            return F.arrow_udf(run, "binary")

        self._encode = each(BytePairEncoder.encode)
        self._decode = each(BytePairEncoder.decode)

    def encode(self, text: Column | str) -> Column:
        """Packed token ids of a whole text; none for a null or empty one."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that packed token ids stand for."""
        return self._decode(ids)
