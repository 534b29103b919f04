"""Byte-level BPE: texts to token ids and back, with a public rank file.

A text is cut by the split pattern, and the bytes of each piece are merged
on their own: always the adjacent pair with the lowest rank, the leftmost on
ties. A segment tree over the byte positions holds the rank of the pair that
starts at each position, so finding the next merge reads the root, and a
merge updates the few positions whose pairs change in logarithmic time. Long
unbroken runs therefore cost n log n.

A null text encodes to no tokens. Both functions work on one row at a time,
so repeated rows and further columns don't matter.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: \s is written as the Unicode property: Python's \s also takes U+001C to U+001F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 500_000
SHORT = 32
TEXTS_AT_ONCE = 500
NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    following = list(range(1, n + 1))
    preceding = list(range(-1, n))
    leaves = 1 << (n - 1).bit_length()

    def pair(start: int) -> int:
        """Rank and start in one number, so that the least is the leftmost of the lowest rank."""
        middle = following[start]
        if middle >= n:
            return NO_PAIR
        rank = ranks.get(piece[start:following[middle]])
        return NO_PAIR if rank is None else rank * n + start

    tree = [NO_PAIR] * leaves + [pair(i) for i in range(n)] + [NO_PAIR] * (leaves - n)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(start: int, value: int) -> None:
        node = leaves + start
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    while tree[1] != NO_PAIR:
        left = tree[1] % n
        merged = following[left]
        after = following[merged]
        following[left] = after
        preceding[after] = left
        update(merged, NO_PAIR)
        update(left, pair(left))
        if preceding[left] >= 0:
            update(preceding[left], pair(preceding[left]))

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:following[start]]])
        start = following[start]
    return ids


@dataclass(frozen=True)
class Merges:
    """Ranks of the tokens, and the rank that each pair of token ids merges into."""

    ranks: dict[bytes, int]
    bytes_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray


def read_merges(ranks: dict[bytes, int]) -> Merges:
    found = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            if token[:cut] in ranks and token[cut:] in ranks:
                found[ranks[token[:cut]] << 32 | ranks[token[cut:]]] = rank
    pairs = np.array(sorted(found), np.int64)
    single = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int64)
    return Merges(ranks, single, pairs, np.array([found[p] for p in pairs.tolist()], np.int64))


def merge_short_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Ids, as 32-bit numbers, of pieces of 2 to SHORT bytes: a row and a tree for each piece, merged in step."""
    leaves = 1 << (max(map(len, pieces)) - 1).bit_length()
    lengths = np.array([len(p) for p in pieces])
    raw = np.frombuffer(b"".join(p.ljust(leaves + 2, b"\0") for p in pieces), np.uint8).reshape(-1, leaves + 2)
    ids = merges.bytes_ids[raw]
    ids[np.arange(leaves + 2) >= lengths[:, None]] = -1
    places = np.arange(leaves + 2)
    following = np.minimum(np.tile(places + 1, (len(pieces), 1)), leaves)
    preceding = np.tile(places - 1, (len(pieces), 1))

    def rank_of(left: np.ndarray, right: np.ndarray, start: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(merges.pairs, key), len(merges.pairs) - 1)
        return np.where((merges.pairs[at] == key) & (left >= 0) & (right >= 0), merges.merged[at] * leaves + start, NO_PAIR)

    tree = np.full((len(pieces), 2 * leaves), NO_PAIR)
    tree[:, leaves:] = rank_of(ids[:, :leaves], ids[:, 1:leaves + 1], places[:leaves])
    width = leaves
    while width > 1:
        width //= 2
        tree[:, width:2 * width] = tree[:, 2 * width:4 * width].reshape(-1, width, 2).min(2)
    rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(rows):
        rank, left = np.divmod(tree[rows, 1], leaves)
        gone = following[rows, left]
        after = following[rows, gone]
        before = preceding[rows, left]
        ids[rows, left], ids[rows, gone] = rank, -1
        following[rows, left], preceding[rows, after] = after, left
        tree[rows, leaves + gone] = NO_PAIR
        tree[rows, leaves + left] = rank_of(rank, ids[rows, after], left)
        first = before >= 0
        with_before, before = rows[first], before[first]
        tree[with_before, leaves + before] = rank_of(ids[with_before, before], rank[first], before)
        changed, nodes = np.concatenate((rows, rows, with_before)), leaves + np.concatenate((gone, left, before))
        while nodes[0] > 1:
            nodes >>= 1
            tree[changed, nodes] = np.minimum(tree[changed, 2 * nodes], tree[changed, 2 * nodes + 1])
        rows = rows[tree[rows, 1] != NO_PAIR]
    kept = ids >= 0
    data, ends = ids[kept].astype(np.int32).tobytes(), 4 * np.cumsum(kept.sum(1))
    return [data[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]


class PieceIds(dict):
    """Ids of the pieces met so far, as bytes of 32-bit numbers."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def learn(self, pieces: set[str]) -> None:
        """Encode those pieces that are new, the short ones together."""
        new = [piece for piece in pieces if piece not in self]
        if len(self) + len(new) > CACHED_PIECES:
            self.clear()
            new = list(pieces)
        short, ranks = [], self.merges.ranks
        for piece in new:
            data = piece.encode("utf-8")
            if data in ranks:
                self[piece] = ranks[data].to_bytes(4, "little")
            elif len(data) <= SHORT:
                short.append((piece, data))
            else:
                self[piece] = np.array(merge_piece(data, ranks), np.int32).tobytes()
        short.sort(key=lambda piece: len(piece[1]))
        for start in range(0, len(short), 4_000):
            some = short[start:start + 4_000]
            self.update(zip([p for p, _ in some], merge_short_pieces([d for _, d in some], self.merges)))


def encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A function from a text column to its token ids, an array of int."""

    merges = read_merges(ranks)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of, split = PieceIds(merges), regex.compile(pattern).findall
        for texts in batches:
            encoded: list[bytes] = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                pieces = [split(text.as_py() or "") for text in texts[start:start + TEXTS_AT_ONCE]]
                ids_of.learn(set().union(*pieces))
                encoded += [b"".join(map(ids_of.__getitem__, some)) for some in pieces]
            offsets = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in encoded]))).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")


def decoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from an array of token ids to the bytes they stand for; null for null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        table = pa.array(tokens, pa.binary())
        for ids in batches:
            chosen = table.take(ids.flatten())
            ends = np.frombuffer(chosen.buffers()[1], np.int32) if len(chosen) else np.zeros(1, np.int32)
            lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = ends[np.concatenate(([0], np.cumsum(lengths)))].astype(np.int32)
            data = chosen.buffers()[2] if len(chosen) else pa.py_buffer(b"")
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data])
            yield pa.compute.if_else(ids.is_valid(), decoded, None) if ids.null_count else decoded

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "binary")
