"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

The leaves of a piece's tree hold, for each symbol, the merge rank of the pair
it forms with the next one; a node holds the lowest rank below it, leftmost
first. The root therefore names the next merge. A merge changes three leaves,
updated in logarithmic time, until no pair can be merged. The trees of many
short pieces are rows of one array and advance together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.pieces import LONGEST_KEPT, PIECE
from starmart.sources.tables import read_table

#: The published split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes of text, or ids, that are unpacked at a time.
UNPACKED_AT_ONCE = 500_000
TABLE_PIECES = 400_000
#: Leaves of the trees that are merged together; each takes about 100 bytes for a moment.
LEAVES_AT_ONCE = 2**17
#: Longer pieces are merged one at a time.
LONG_PIECE = 2_048
_NONE = np.iinfo(np.int64).max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and its byte.

    Printable Latin-1 bytes stand for themselves, the others for the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Vocabulary and merges of a tokenizers file, with encoding and decoding of texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        to_byte = byte_symbols()
        self.specials = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items() if all(c in to_byte for c in token)}
        self.bytes_of |= {i: token.encode() for token, i in self.specials.items()}
        self.first_symbols = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.first_symbols[byte] = vocabulary[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank_of = dict(zip(self.keys.tolist(), self.order.tolist()))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or ``_NONE`` where there is none (a negative symbol joins nothing)."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.array([len(p) for p in pieces])
        for i in np.flatnonzero(lengths > LONG_PIECE).tolist():
            out[i] = self._merge_long(pieces[i])
        classes = np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for k in np.unique(classes[lengths <= LONG_PIECE]).tolist():
            rows = np.flatnonzero((classes == k) & (lengths <= LONG_PIECE))
            for part in np.array_split(rows, max(1, len(rows) * 2**k // LEAVES_AT_ONCE)):
                for row, ids in zip(part, self._merge_trees([pieces[i] for i in part], 2**k)):
                    out[row] = ids
        return out

    def _merge_trees(self, pieces: list[bytes], width: int) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        inside = np.arange(width) < lengths[:, None]
        symbols = np.full((len(pieces), width + 1), -1)
        symbols[:, :width][inside] = self.first_symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = np.tile(np.arange(-1, width), (len(pieces), 1))
        places = np.arange(width)
        ranks = self.ranks(symbols[:, :-1], symbols[:, 1:])
        tree = np.full((len(pieces), 2 * width), _NONE)
        tree[:, width:] = np.where(ranks == _NONE, _NONE, ranks * width + places)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            then = after[rows, gone]
            symbols[rows, at], symbols[rows, gone] = self.merged[rank], -1
            after[rows, at] = then
            before[rows, then] = at
            ahead = before[rows, at]
            self._set(tree, rows, gone, np.full(len(rows), _NONE), width)
            self._set(tree, rows, at, self.ranks(symbols[rows, at], symbols[rows, then]), width)
            some = ahead >= 0
            self._set(tree, rows[some], ahead[some], self.ranks(symbols[rows[some], ahead[some]], symbols[rows[some], at[some]]), width)
            rows = rows[tree[rows, 1] != _NONE]
        kept = symbols[:, :width] >= 0
        ids = symbols[:, :width][kept].astype("<u4").tobytes()
        cuts = np.concatenate([[0], np.cumsum(kept.sum(1))]) * 4
        return [ids[i:j] for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        """``_merge_trees`` for one piece, with plain integers and a flat list as the tree."""
        n, width = len(piece), 1 << (len(piece) - 1).bit_length()
        first = self.first_symbols[np.frombuffer(piece, np.uint8)]
        ranks = self.ranks(first[:-1], first[1:])
        levels = [np.full(width, _NONE)]
        levels[0][: n - 1] = np.where(ranks == _NONE, _NONE, ranks * width + np.arange(n - 1))
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [_NONE, *np.concatenate(levels[::-1]).tolist()]
        symbols, merged, rank_of = first.tolist(), self.merged.tolist(), self.rank_of
        before, after = list(range(-1, n)), list(range(1, n + 1))

        def renew(leaf: int) -> None:
            then = after[leaf]
            rank = rank_of.get(symbols[leaf] << 32 | symbols[then]) if symbols[leaf] >= 0 and then < n else None
            node = leaf + width
            tree[node] = _NONE if rank is None else rank * width + leaf
            while node > 1:
                lowest = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == lowest:
                    return
                tree[node] = lowest

        while tree[1] != _NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            symbols[at], symbols[gone], after[at] = merged[rank], -1, after[gone]
            before[after[at]] = at
            renew(gone)
            renew(at)
            if before[at] >= 0:
                renew(before[at])
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, leaves: np.ndarray, ranks: np.ndarray, width: int) -> None:
        """Give one leaf of each tree a new rank and renew the nodes above it."""
        node = leaves + width
        tree[rows, node] = np.where(ranks == _NONE, _NONE, ranks * width + leaves)
        for _ in range(width.bit_length() - 1):
            node = node // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def encode(self, texts: list[str | None], table: dict[str, bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers.

        ``table`` holds the ids of pieces met before; new ones are merged
        together and added. It starts afresh when it has over ``TABLE_PIECES``.
        """
        if len(table) > TABLE_PIECES:
            table.clear()
        cut = [self.special.split(t or "") if self.special else [t or ""] for t in texts]
        pieces = [[PIECE.findall(part) for part in parts[::2]] for parts in cut]
        new = {p: SPLIT.findall(p) for p in set(chain.from_iterable(chain.from_iterable(pieces))) if p not in table}
        words = [w for w in {w for found in new.values() for w in found} if w not in table]
        table.update(zip(words, self.merge([w.encode("utf-8", "surrogatepass") for w in words])))
        table.update([(p, b"".join(map(table.__getitem__, found))) for p, found in new.items()])
        out = []
        for parts, found in zip(cut, pieces):
            ids = [b"".join(map(table.__getitem__, part)) for part in found]
            for i, name in enumerate(parts[1::2]):
                ids[i] += self.specials[name].to_bytes(4, "little")
            out.append(b"".join(ids))
        for piece in {*new, *words}:
            if len(piece) > LONGEST_KEPT:
                del table[piece]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a run of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of the file at ``path``, read once per Python process."""
    return Codec(path)


def _in_parts(batch: pa.Array, size: int = UNPACKED_AT_ONCE) -> Iterator[pa.Array]:
    """The values of a batch in runs that end with the value that reaches ``size`` bytes or items, so few are unpacked at once."""
    lengths = pc.list_value_length(batch) if pa.types.is_list(batch.type) else pc.binary_length(batch)
    ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(batch):
        end = min(int(np.searchsorted(ends, done + size)) + 1, len(batch))
        yield batch.slice(start, end - start)
        start, done = end, int(ends[end - 1])


def encode_texts(text: Column, path: str) -> Column:
    """Token ids of ``text`` (null: none) by the tokenizers file at ``path``, as ``array<int>``."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table: dict[str, bytes] = {}
        for batch in batches:
            for part in _in_parts(batch):
                ids = codec(path).encode(part.to_pylist(), table)
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The text that token ids stand for, special strings included; null where ``ids`` is."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in _in_parts(batch):
                yield pa.array([None if i.values is None else codec(path).decode(i.values.to_numpy(zero_copy_only=False)) for i in part], pa.string())

    return decode(ids)


def document_codec_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the text that comes back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode_texts(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
