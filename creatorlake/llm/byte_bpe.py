"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the tokenizer's pattern and each piece is merged on its own:
again and again the adjacent pair of lowest rank, leftmost first, becomes one
token. A segment tree over the piece's byte positions holds the rank of the pair
that starts at each live position, so its root names the next merge, and a merge
updates three leaves: n bytes take O(n log n) steps, also in a piece of a
million letters without a space.

Token ids are kept as packed little-endian unsigned 32-bit integers, the layout
training jobs map into memory. Null texts encode like empty ones, to no tokens.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.common import read

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces remembered by one Python worker, and their characters: about 150 MB, also if pieces are very long.
REMEMBERED_PIECES = 800_000
REMEMBERED_CHARS = 16_000_000
# Pieces up to this many bytes are merged together, so many at once.
SHORT = 64
SHORT_AT_ONCE = 8_192
GROUP_CHARS = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of lines ``<base64 token> <rank>``."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


# Stands in the tree where no mergeable pair starts; above every rank times every position.
NONE = 1 << 62


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    levels = (n - 1).bit_length()
    leaves = 1 << levels
    rank_of = ranks.get
    after = list(range(1, n + 2))  # start of the next live token
    before = list(range(-1, n))  # start of the previous one
    # A leaf is rank and position as one number, so that the least is the leftmost of the lowest rank.
    tree = [NONE] * (2 * leaves)
    for start in range(n - 1):
        if (rank := rank_of(piece[start : start + 2])) is not None:
            tree[leaves + start] = rank << levels | start
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while (least := tree[1]) < NONE:
        start = least & (leaves - 1)
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        changed = [(gone, NONE)]
        for first, second in ((start, end), (before[start], start)):
            if first >= 0:
                rank = rank_of(piece[first : after[second]]) if second < n else None
                changed.append((first, NONE if rank is None else rank << levels | first))
        for position, value in changed:
            node = leaves + position
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other
                if tree[node] == value:
                    break
                tree[node] = value
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class ShortPieces:
    """The same merges for many short pieces at once: one tree a row, one merge a step in every row."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks.get(bytes([byte]), -1) for byte in range(256)])
        pairs = sorted(
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs, self.pair_ranks = np.array([*pairs, (NONE, 0)]).T.copy()

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, levels: int) -> np.ndarray:
        """Rank and position of pairs of adjacent token ids as one number; ``NONE`` if they don't merge."""
        wanted = left << 32 | right
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, self.pair_ranks[found] << levels | at, NONE)

    def merge(self, pieces: Sequence[bytes], levels: int) -> list[bytes]:
        """Packed token ids of pieces of at most ``2**levels`` bytes."""
        width, places = 1 << levels, np.arange(1 << levels)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        # One column more than bytes, so that the end of a piece is a place too.
        ids = np.pad(self.byte_ids[raw], ((0, 0), (0, 1)))
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = after - 2
        alive = places < lengths[:, None]
        tree = np.full((len(pieces), 2 * width), NONE)
        pair = places + 1 < lengths[:, None]
        tree[:, width:] = np.where(pair, self.leaf(ids[:, :-1], ids[:, 1:], places, levels), NONE)
        for level in range(levels - 1, -1, -1):
            size = 1 << level
            tree[:, size : 2 * size] = tree[:, 2 * size : 4 * size].reshape(-1, size, 2).min(axis=2)
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            least = tree[rows, 1]
            at = least & (width - 1)
            gone = after[rows, at]
            end = after[rows, gone]
            ids[rows, at] = new = least >> levels
            after[rows, at] = end
            before[rows, end] = at
            alive[rows, gone] = False
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = np.where(end < lengths[rows], self.leaf(new, ids[rows, end], at, levels), NONE)
            first = before[rows, at]
            has = first >= 0
            tree[rows[has], width + first[has]] = self.leaf(ids[rows[has], first[has]], new[has], first[has], levels)
            changed = np.concatenate([rows, rows, rows[has]])
            node = np.concatenate([gone, at, first[has]]) + width
            for _ in range(levels):
                node >>= 1
                tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
            rows = rows[tree[rows, 1] < NONE]
        packed = ids[:, :-1][alive].astype("<u4").tobytes()
        ends = (4 * alive.sum(axis=1).cumsum()).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Encoder(dict):
    """Piece to packed token ids. A new piece gets an empty value at first, filled with many others at once."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.token_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self.short = ShortPieces(ranks)
        self.pieces = regex.compile(SPLIT).findall
        self.new: list[str] = []
        self.chars = 0

    def __missing__(self, piece: str) -> bytearray:
        self.new.append(piece)
        self.chars += len(piece)
        self[piece] = packed = bytearray()
        return packed

    def fill(self) -> None:
        """Merge all new pieces."""
        by_levels: dict[int, list[tuple[bytes, bytearray]]] = {}
        for piece in self.new:
            raw = piece.encode()
            if raw not in self.ranks and len(raw) <= SHORT:
                by_levels.setdefault((len(raw) - 1).bit_length(), []).append((raw, self[piece]))
            else:
                self[piece][:] = array("I", merge(raw, self.ranks)).tobytes()
        for levels, short in by_levels.items():
            for start in range(0, len(short), SHORT_AT_ONCE):
                raws, packed = zip(*short[start : start + SHORT_AT_ONCE])
                for place, ids in zip(packed, self.short.merge(raws, levels)):
                    place[:] = ids
        self.new.clear()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed token ids of whole texts, read in groups of about ``GROUP_CHARS`` characters."""
        out: list[bytes] = []
        group: list[list[bytearray]] = []
        chars = 0

        def flush() -> None:
            self.fill()
            out.extend(map(b"".join, group))
            group.clear()
            if len(self) > REMEMBERED_PIECES or self.chars > REMEMBERED_CHARS:
                self.clear()
                self.chars = 0

        for text in texts:
            group.append(list(map(self.__getitem__, self.pieces(text))))
            chars += len(text)
            if chars > GROUP_CHARS:
                flush()
                chars = 0
        flush()
        return out

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.token_of, array("I", packed)))


_encoders: dict[str, Encoder] = {}


def _own_encoder(name: str, ranks: Broadcast) -> Encoder:
    """This worker's encoder, kept from task to task; only the latest vocabulary's."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(ranks.value)
    return _encoders[name]


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a text column to its packed token ids; whole texts are encoded."""
    shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_own_encoder(name, shared).encode(texts), dtype=object)

    return lambda text: encode(F.coalesce(text, F.lit("")))


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a column of packed token ids to the UTF-8 bytes they stand for."""
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def decode(tokens: pd.Series) -> pd.Series:
        token_of = shared.value.__getitem__
        return tokens.map(lambda packed: b"".join(map(token_of, array("I", packed))))

    return decode


def round_trip(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a text column to its packed ``tokens`` and ``decoded``, the bytes these stand for.

    It gives the same as ``encoder`` and ``decoder`` one after the other, but Spark would then
    encode every text twice, once for its tokens and once for decoding them.
    """
    shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    @F.pandas_udf("tokens binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = _own_encoder(name, shared)
        tokens = own.encode(texts)
        return pd.DataFrame({"tokens": tokens, "decoded": map(own.decode, tokens)}, dtype=object)

    return lambda text: both(F.coalesce(text, F.lit("")))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    coded = docs.select("doc_id", round_trip(docs.sparkSession, ranks)(F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The default rank file in a folder; the folder defaults to the one in ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encoded_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``tokens``, ``n_tokens`` and ``exact``, whether the tokens decode to the very text."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc")
    coded = docs.select("doc_id", crc, round_trip(docs.sparkSession, ranks)(F.col("text")).alias("coded"))
    return coded.select("doc_id", "crc", "coded.*").select(
        "doc_id",
        "tokens",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        (F.crc32("decoded") == F.col("crc")).alias("exact"),
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; see ``token_digests``."""
    return token_digests(read(spark, tables_dir, "documents", "doc_id", "text"), read_ranks(rank_file(tokenizer_dir)))
