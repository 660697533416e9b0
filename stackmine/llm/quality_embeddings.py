"""Quality scores from supervised subword embeddings.

Words, pairs of neighbouring words and byte n-grams of a text are hashed to learned vectors.
Their mean goes through a softmax layer that tells good texts from bad ones.  A pair of
words is hashed by the difference of its two hashes, so all immediate repetitions share one
vector.  Every text is scored over all its bytes; null counts as empty, and an empty text
gets the score of the bias alone.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stackmine.llm.texts import byte_buffer, in_fold, row_spans, sample_per_label
from stackmine.sources.tables import read_table

BUCKET_BITS = 16
DIMENSIONS = 8
GRAMS = (4,)
ODD = np.uint64(0x9E3779B97F4A7C15)


def bucket(keys: np.ndarray) -> np.ndarray:
    """Buckets of 64-bit keys."""
    return ((keys ^ keys >> np.uint64(32)) * ODD >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of several texts, and the text that each belongs to."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    letters = data.astype(np.uint64)
    found, owners = [], []
    for n in GRAMS:
        if len(data) >= n:
            keys = np.full(len(data) - n + 1, n, np.uint64)
            for i in range(n):
                keys = keys << np.uint64(8) | letters[i:len(letters) - n + 1 + i]
            whole = owner[:len(keys)] == owner[n - 1:]
            found.append(bucket(keys[whole]))
            owners.append(owner[:len(keys)][whole])
    ink = (data != 32) & ((data < 9) | (data > 13))
    opens = ink & np.concatenate([[True], ~ink[:-1] | (owner[1:] != owner[:-1])])[:len(ink)]
    if (starts := np.flatnonzero(opens)).size:
        inked = np.flatnonzero(ink)
        word = np.cumsum(opens)[inked] - 1
        place = (inked - starts[word]).astype(np.uint64)
        mixed = (letters[inked] + np.uint64(1)) * ((place * np.uint64(2) + np.uint64(1)) * ODD ^ place << np.uint64(40))
        hashes = np.add.reduceat(mixed, np.searchsorted(word, np.arange(len(starts))))
        near = owner[starts[:-1]] == owner[starts[1:]]
        found += [bucket(hashes), bucket((hashes[1:] - hashes[:-1])[near] * np.uint64(3))]
        owners += [owner[starts], owner[starts[1:]][near]]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class SubwordModel:
    """Learned vectors, and the softmax layer over the two labels."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        # A mean of vectors times the output layer is a mean of one number per bucket.
        margin = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float64)
        data, bounds = byte_buffer(texts)
        out = np.empty(len(texts))
        for start, stop in row_spans(bounds, 1 << 18):
            found, owner = features(data[bounds[start]:bounds[stop]], bounds[start:stop + 1] - bounds[start])
            size = np.bincount(owner, minlength=stop - start)
            out[start:stop] = np.bincount(owner, margin[found], stop - start) / np.maximum(size, 1)
        return 1 / (1 + np.exp(-(out + self.bias[1] - self.bias[0])))


def train(rows: list[tuple[int, str]], epochs: int = 6, batch: int = 32, rate: float = 0.2) -> SubwordModel | None:
    """Fit to (label 0 or 1, text) rows by stochastic gradient descent with per-weight steps."""
    if not rows:
        return None
    rng = np.random.default_rng(7)
    rows = sorted(rows)
    model = SubwordModel(rng.uniform(-0.1, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32),
                         rng.uniform(-0.5, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32))
    params = [model.vectors, model.output, model.bias]
    squares = [np.full_like(p, 1e-8) for p in params]
    groups = []
    order = rng.permutation(len(rows))
    for at in range(0, len(order), batch):
        chosen = [rows[i] for i in order[at:at + batch]]
        found, owner = features(*byte_buffer(pa.array([text for _, text in chosen])))
        keys, counts = np.unique(found * batch + owner, return_counts=True)
        weight = counts / np.maximum(np.bincount(owner, minlength=batch), 1)[keys % batch]
        touched, first = np.unique(keys // batch, return_index=True)
        groups.append((keys // batch, keys % batch, weight.astype(np.float32), touched, first,
                       np.array([label for label, _ in chosen])))
    for _ in range(epochs):
        for g in rng.permutation(len(groups)):
            found, owner, weight, touched, first, goal = groups[g]
            mean = np.stack([np.bincount(owner, column * weight, len(goal)) for column in model.vectors[found].T], axis=1)
            logits = mean @ model.output + model.bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(goal)), goal] -= 1
            back = (error @ model.output.T)[owner] * weight[:, None]
            slopes = (np.add.reduceat(back, first) if len(first) else back, mean.T @ error, error.sum(axis=0))
            for p, s, at, slope in zip(params, squares, (touched, slice(None), slice(None)), slopes):
                s[at] += slope ** 2
                p[at] -= rate * slope / np.sqrt(s[at])
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> DataFrame:
    """At most ``per_label`` documents of each quality, with up to 1,000 characters from a
    random place of each."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = sample_per_label(marked, "label", F.xxhash64("doc_id"), per_label)
    # The sample's size is bounded by per_label, so it can be broadcast.
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 1000, F.lit(1))).cast("int") + 1
    return rows.select("label", F.substring(F.col("text"), start, F.lit(1000)).alias("passage"))


def quality_score(model: SubwordModel | None, text: Column) -> Column:
    """The probability that a text is of good quality."""
    if model is None:
        return F.lit(0.5)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def quality_embeddings_job(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; a fifth of the labelled ones is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    sample = labelled_texts(docs, read_table(spark, folder, "labels").where(~held_out))
    model = train([tuple(r) for r in sample.collect()])
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")).select(
        "*", (F.col("score") >= threshold).cast("int").alias("predicted"))
