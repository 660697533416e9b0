"""Token ids of a corpus as ORC files, in ascending document order.

ORC stores the ids with integer run-length encoding.  Row indexes and Bloom filters on
``doc_id`` let a reader skip the stripes and row groups that hold none of the documents it
wants, and a large file is read by several tasks, stripe by stripe.

Every document ends with the end id.  Null texts are encoded as empty texts.  Rows without
``doc_id`` come first, and rows with equal ``doc_id`` follow each other in any order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from stackmine.llm.texts import int_lists, text_slices
from stackmine.llm.words import WordCache, kept_in_worker
from stackmine.session import run_dir
from stackmine.sources.tables import read_table

SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


class LibraryEncoder:
    """Encodes through the tokenizers library; a special token's string is ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # a space

    def encode_parts(self, texts: list[str]) -> list[bytes]:
        """Ids of texts.  Words with a space before them go to the library many at a time,
        as one text whose ids are cut where a token starts with a space."""
        words = [t for t in texts if t[:1] == " " and not t[1:2].isspace() and not t[-1].isspace() and " " not in t[1:]]
        known: dict[str, bytes] = {}
        lines = [words[at:at + 256] for at in range(0, len(words), 256)]
        for line, ids in zip(lines, self.library_ids(["".join(line) for line in lines])):
            starts, data = (np.flatnonzero(self.opens[ids]) * 4).tolist(), ids.tobytes()
            known.update(zip(line, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])), strict=True))
        others = [t for t in texts if t not in known]
        known.update(zip(others, (ids.tobytes() for ids in self.library_ids(others))))
        return [known[t] for t in texts]

    def library_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Write (doc_id, text) rows as ORC files with ids sorted by document.

    A file holds one range of documents; ``shard`` numbers the ranges in order, and
    ``shard_start`` counts the ids before a document in its range.
    """
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = kept_in_worker(definition, lambda: WordCache(LibraryEncoder(definition).encode_parts))
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = int_lists([x + end for part in text_slices(batch.column(1)) for x in cache.encode(part)])
            counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            before = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(counts), shard, np.int32)), pa.array(before), pa.array(counts), ids],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write
     .option("compression", "zstd").option("orc.create.index", "true").option("orc.row.index.stride", 10_000)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents, with ``start``: how many ids all documents before them hold."""
    rows = spark.read.schema(SCHEMA).orc(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    # One row for each written range, so the broadcast is bounded by the number of tasks.
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


@arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    bounds, data = ids.offsets.to_numpy() * 4, memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def token_files_job(spark: SparkSession, folder: str, out: str | None = None,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids, then read the files back with offsets and checksums."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    out = out or run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), definition, 2, out)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
