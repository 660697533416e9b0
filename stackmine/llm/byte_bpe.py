"""Byte-level BPE encoding and decoding with NumPy matrices.

The split pattern cuts a text into pieces.  Pieces of similar length form the rows of a
padded matrix of token ids.  In every round each row merges its leftmost pair of lowest
rank, found through a hashed pair table, and closes the gap; rows without a mergeable pair
leave the matrix.  Pieces over 256 bytes merge all places of their lowest pair in one round,
which gives the same tokens in fewer rounds.

Null texts are encoded as empty texts, which have no ids.  Null id lists decode to null.
Decoding returns bytes, since a part of a text may end inside a character.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stackmine.llm.pair_table import PairTable
from stackmine.llm.texts import int_lists, text_slices
from stackmine.llm.words import WordCache, kept_in_worker
from stackmine.sources.tables import read_table

# The published split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
LONG_PIECE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Merges by rank, where a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                          for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], np.int64).reshape(-1, 3)
        self.table = PairTable(pairs[:, 0], pairs[:, 1], pairs[:, 2])
        self.split = regex.compile(PATTERN)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.table.find(np.maximum(left, 0), np.maximum(right, 0))
        return np.where((found < 0) | (left < 0) | (right < 0), NO_PAIR, found)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as a buffer of 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self.merge_long(piece).tobytes()
            elif piece:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, members in buckets.items():
            for at in range(0, len(members), 8192):
                self.merge_rows(width, members[at:at + 8192], pieces, out)
        return out

    def merge_rows(self, width: int, members: list[int], pieces: list[bytes], out: list[bytes]) -> None:
        rows = np.array(members)
        sizes = np.array([len(pieces[i]) for i in members])
        data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in members), np.uint8)
        ids = np.where(np.arange(width) < sizes[:, None], self.of_byte[data.reshape(-1, width)], np.int32(-1))
        ranks = np.full_like(ids, NO_PAIR)
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            place = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), place]
            if (done := best == NO_PAIR).any():
                for i, row, size in zip(rows[done], ids[done], sizes[done]):
                    out[i] = row[:size].tobytes()
                alive = ~done
                rows, ids, ranks, sizes, place, best = (x[alive] for x in (rows, ids, ranks, sizes, place, best))
                if not len(rows):
                    return
            at = np.arange(len(rows))
            ids[at, place] = best
            keep = np.arange(ids.shape[1]) != place[:, None] + 1
            ids, ranks = (x[keep].reshape(len(rows), -1) for x in (ids, ranks))
            sizes -= 1
            before, after = np.maximum(place - 1, 0), np.minimum(place + 1, ids.shape[1] - 1)
            ranks[at, place] = np.where(after > place, self.pair_ranks(ids[at, place], ids[at, after]), NO_PAIR)
            ranks[at, before] = np.where(place > 0, self.pair_ranks(ids[at, before], ids[at, place]), ranks[at, before])

    def merge_long(self, piece: bytes) -> np.ndarray:
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            if (best := ranks.min()) == NO_PAIR:
                break
            places = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(places, prepend=-2) > 1)
            nth = np.arange(len(places)) - np.searchsorted(run, run)
            places = places[nth % 2 == 0]  # in a run of equal tokens every other pair merges
            ids[places] = best
            ids = np.delete(ids, places + 1)
        return ids

    def encode_parts(self, texts: list[str]) -> list[bytes]:
        """Ids of texts, or of parts of texts that start with a piece."""
        cut = [self.split.findall(text) for text in texts]
        distinct = list({piece for pieces in cut for piece in pieces})
        get = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct]))).__getitem__
        return [b"".join(map(get, pieces)) for pieces in cut]


def encode_ids(spark: SparkSession, ranks: dict[bytes, int], text: Column) -> Column:
    """The token ids of a text column as ``array<int>``."""
    shared = spark.sparkContext.broadcast(ranks)  # one vocabulary file, whatever the corpus size
    key = uuid.uuid4().hex

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = kept_in_worker(key, lambda: WordCache(BytePairs(shared.value).encode_parts))
        for texts in batches:
            yield int_lists([ids for part in text_slices(texts) for ids in cache.encode(part)])

    return encode(text)


def decode_ids(spark: SparkSession, ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that a column of token ids stands for."""
    shared = spark.sparkContext.broadcast(ranks)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: data for data, rank in shared.value.items()}.__getitem__
        for lists in batches:
            yield pa.array([None if row is None else b"".join(map(token, row.values.to_numpy().tolist()))
                            for row in (x if x.is_valid else None for x in lists)], pa.binary())

    return decode(ids)


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_bpe_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, with digests of its ids and of the decoded bytes."""
    ranks = read_ranks(rank_file(tokenizer_dir))
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode_ids(spark, ranks, F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, ranks, F.col("ids")), 256).alias("decoded_sha256"))
