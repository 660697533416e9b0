"""Quality rules: gradient-boosted trees over document statistics.

Words are runs of characters other than ASCII white space.  Fixed base rules fail texts that
are too short or mostly repetition; the trees judge the others from ratios of the same
statistics.  The trees are trained on a bounded sample of labelled documents, flattened into
node arrays, and applied to whole batches.  Scores never rise with the shares of symbols,
repeated lines or repeated words.

Null texts count as empty; texts without words fail the base rules.  Without labelled rows,
only the base rules apply.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, LongType, StructType

from stackmine.llm.texts import byte_buffer, sample_per_label, text_slices
from stackmine.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
# 1: the score may only rise with the ratio, -1: only fall, 0: free.
DIRECTIONS = (0, 0, -1, -1, -1, 0, 0)


def byte_flags(members: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(members)] = True
    return flags


IS_SYMBOL, IS_WHITE = byte_flags(SYMBOLS), byte_flags(WHITE)
IS_CAPITAL, IS_MARK = byte_flags(bytes(range(65, 91))), byte_flags(b"!?.,;:")


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """For each text, how many words lie in 3-word windows that occur in it at least twice."""
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for words in texts for w in words], np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    repeated = np.zeros(len(ids), bool)
    if len(ids) > 2:
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        keys = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True)[1]
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        _, which, count = np.unique(keys[inside] * len(texts) + owner[inside], return_inverse=True, return_counts=True)
        starts = inside[count[which] > 1]
        for step in range(3):
            repeated[starts + step] = True
    return np.bincount(owner, repeated, len(texts)).astype(np.int64)


def statistics(texts: list[str]) -> np.ndarray:
    """One row of COUNTS for each text."""
    data, bounds = byte_buffer(pa.array(texts, pa.string()))
    words = [text.encode().split() for text in texts]
    lines = [[line for line in text.encode().split(b"\n") if line.strip(WHITE)] for text in texts]
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    return np.column_stack([
        [len(w) for w in words],
        total((data & 0xC0 != 0x80) & ~IS_WHITE[data]),
        total(IS_SYMBOL[data]),
        [len(found) - len(set(found)) for found in lines],
        repeated_words(words),
        [len(found) for found in lines],
        total(IS_CAPITAL[data]),
        total(IS_MARK[data])]).astype(np.int64)


@arrow_udf(StructType([(lambda s: s.fields[0])(StructType().add(name, LongType())) for name in COUNTS]))
def document_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text as a struct."""
    rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(statistics, text_slices(texts))])
    return pa.StructArray.from_arrays([pa.array(column) for column in np.ascontiguousarray(rows.T)], names=list(COUNTS))


def ratios(counts: np.ndarray) -> np.ndarray:
    """The inputs of the trees: the log of the length, and shares that don't depend on it."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, marks = np.maximum(counts, 0).astype(float).T
    some, text = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(words), chars / some, symbols / some, dup_lines / np.maximum(lines, 1),
                            repeats / some, capitals / text, marks / some])


@dataclass
class Trees:
    """Full binary trees of one depth in node arrays; node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        depth = self.leaf.shape[1].bit_length() - 1
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees | None:
    """Boosted trees on the logistic loss, with second-order leaf values.

    A split on a constrained ratio is allowed only in its direction, and the middle of the
    two child values bounds all values below them, so no deeper split can undo the order.
    """
    if not len(y):
        return None
    mean = np.clip(y.mean(), 0.01, 0.99)
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    margin = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        parts = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = parts.pop(node)
            feature, threshold, left, right = best_split(x[rows], slope[rows], bend[rows], cuts, low, high)
            model.feature[t, node], model.threshold[t, node] = feature, threshold
            above = x[rows, feature] > threshold
            middle = (left + right) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                DIRECTIONS[feature] if np.isfinite(threshold) else 0, ((low, high), (low, high)))
            parts[2 * node + 1], parts[2 * node + 2] = (rows[~above], *bounds[0]), (rows[above], *bounds[1])
        for node, (rows, low, high) in parts.items():
            value = rate * np.clip(slope[rows].sum() / (bend[rows].sum() + 1), low, high) if len(rows) else 0.0
            model.leaf[t, node - inner] = value
            margin[rows] += value
    return model


def best_split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray],
               low: float, high: float) -> tuple[int, float, float, float]:
    """Feature, threshold and both child values; an infinite threshold sends all rows left."""
    value = lambda g, h: np.clip(g / (h + 1), low, high)
    gain_of = lambda g, h, v: 2 * g * v - (h + 1) * v * v
    g, h = slope.sum(), bend.sum()
    whole = value(g, h)
    best, found = gain_of(g, h, whole) + 1e-6, (0, np.inf, whole, whole)
    for feature, edges in enumerate(cuts):
        place = np.searchsorted(edges, x[:, feature])  # x <= edges[i] for each i >= place
        left_g = np.cumsum(np.bincount(place, slope, len(edges) + 1))[:-1]
        left_h = np.cumsum(np.bincount(place, bend, len(edges) + 1))[:-1]
        left, right = value(left_g, left_h), value(g - left_g, h - left_h)
        gain = gain_of(left_g, left_h, left) + gain_of(g - left_g, h - left_h, right)
        gain[DIRECTIONS[feature] * (right - left) < 0] = -np.inf
        if len(edges) and gain[i := int(gain.argmax())] > best:
            best, found = gain[i], (feature, edges[i], left[i], right[i])
    return found


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> Trees | None:
    """Fit the trees to at most ``per_label`` labelled documents of each quality."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = sample_per_label(marked, "label", F.xxhash64("doc_id"), per_label)
    # The sample's size is bounded by per_label, so it can be broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", document_statistics("text").alias("s")).select("label", "s.*").collect())
    table = np.array(sorted(tuple(r) for r in rows), float).reshape(-1, len(COUNTS) + 1)
    return train(ratios(table[:, 1:]), table[:, 0])


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated 3-word windows."""
    return (n_words < 50) | (n_repeat_words * 100 > n_words * 50)


def trees_keep(model: Trees | None, threshold: float, counts: list[Column]) -> Column:
    """Whether the trees give at least ``threshold`` to documents with these statistics."""
    if model is None:
        return F.lit(True)

    @arrow_udf(BooleanType())
    def judge(*columns: pa.Array) -> pa.Array:
        return pa.array(model.scores(ratios(np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns]))) >= threshold)

    return judge(*counts)


def judge_quality(docs: DataFrame, model: Trees | None, threshold: float = 0.3) -> DataFrame:
    """Documents (doc_id, text) with their statistics, ``base_failed`` and ``kept``."""
    counted = docs.select("doc_id", document_statistics("text").alias("s")).select("doc_id", "s.*")
    failed = fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    return counted.select("*", failed.alias("base_failed"),
                          trees_keep(model, threshold, [F.col(c) for c in COUNTS]).alias("_fine")).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("_fine")).alias("kept"))


def quality_trees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, train_on(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept")
