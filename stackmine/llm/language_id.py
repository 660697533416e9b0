"""Language identification with a byte-level convolutional network.

A text is cut into windows of 256 bytes.  Filters of several widths slide over each
window, each keeps its strongest response, and a softmax turns these into language
probabilities.  A text's probabilities are the byte-weighted mean over all its windows,
so long and mixed texts count as a whole.

The network learns from at most ``per_language`` labelled documents of each language, with
three windows of each.  Null texts and texts without a letter get ``und`` and score 0; so
does every text if no labelled row exists.  Repeated rows are judged independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stackmine.llm.texts import byte_buffer, in_fold, sample_per_label
from stackmine.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 4
UNDETERMINED = "und"
# The rows of the filter matrix that a filter of each width uses.
REACH = np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None] < np.repeat(WIDTHS, FILTERS)


def window_matrix(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One column of WINDOW bytes per start, zero behind its stop."""
    at = starts + np.arange(WINDOW)[:, None]
    return np.where(at < stops, data[np.minimum(at, len(data) - 1)], 0)


@dataclass
class ByteConvNet:
    """Byte vectors, filters over up to four of them, and a dense softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """(position, window, bytes in reach x vector): what the filters see."""
        seen, span = np.take(self.vectors, windows, axis=0), WINDOW - max(WIDTHS) + 1
        return np.concatenate([seen[i:i + span] for i in range(max(WIDTHS))], axis=2)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        seen = self.patches(windows)
        found = (seen.reshape(-1, seen.shape[2]) @ self.filters).reshape(*seen.shape[:2], -1)
        return softmax(np.maximum(found.max(axis=0), 0) @ self.dense + self.bias)

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's index and its probability, for each text."""
        data, bounds = byte_buffer(texts)
        sizes = np.diff(bounds)
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), counts)
        starts = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
        weights = np.minimum(bounds[owner + 1] - starts, WINDOW)
        total = np.zeros((len(sizes), len(self.languages)))
        for at in range(0, len(owner), 64):
            part = slice(at, at + 64)
            found = self.probabilities(window_matrix(data, starts[part], bounds[owner[part] + 1]))
            np.add.at(total, owner[part], found * weights[part, None])
        total /= np.maximum(sizes, 1)[:, None]
        return total.argmax(axis=1), np.clip(total.max(axis=1), 0, 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def labelled_windows(docs: DataFrame, per_language: int = 500) -> DataFrame:
    """Language and text passages of a bounded number of labelled documents."""
    size = F.length("text")
    passages = F.array(*[
        F.substring(F.col("text"), F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(size - WINDOW, F.lit(1))).cast("int") + 1,
                    F.lit(WINDOW)) for i in range(3)])
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", F.xxhash64("text").alias("_order"), passages.alias("passages")))
    return sample_per_label(rows, "lang", F.col("_order"), per_language).select(
        "lang", F.explode("passages").alias("passage"))


def train(rows: list[tuple[str, str]], epochs: int = 4, batch: int = 64, rate: float = 0.01) -> ByteConvNet | None:
    """Fit the network to (language, passage) rows with Adam; None without rows."""
    if not rows:
        return None
    rows = sorted(rows)
    languages = sorted({lang for lang, _ in rows})
    goal = np.searchsorted(languages, [lang for lang, _ in rows])
    data, bounds = byte_buffer(pa.array([text for _, text in rows]))
    windows = window_matrix(data, bounds[:-1], bounds[1:])
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, 0.5, shape).astype(np.float32)
    net = ByteConvNet(languages, draw(256, EMBEDDING), draw(*REACH.shape) * REACH,
                      draw(REACH.shape[1], len(languages)) / 4, np.zeros(len(languages), np.float32))
    params = [net.vectors, net.filters, net.dense, net.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            step += 1
            for p, m, v, g in zip(params, first, second, gradients(net, windows[:, chosen], goal[chosen])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


def gradients(net: ByteConvNet, windows: np.ndarray, goal: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients; only each filter's strongest position passes one back."""
    column = np.arange(len(goal))[:, None]
    seen = net.patches(windows)
    found = (seen.reshape(-1, seen.shape[2]) @ net.filters).reshape(*seen.shape[:2], -1)
    place = found.argmax(axis=0)
    hidden = np.maximum(np.take_along_axis(found, place[None], axis=0)[0], 0)
    error = softmax(hidden @ net.dense + net.bias)
    error[column[:, 0], goal] -= 1
    error /= len(goal)
    back = (error @ net.dense.T) * (hidden > 0)
    filters = np.einsum("wf,wfp->pf", back, seen[place, column]) * REACH
    vectors = np.zeros_like(net.vectors)
    for i in range(max(WIDTHS)):
        used = net.filters[i * EMBEDDING:(i + 1) * EMBEDDING]
        np.add.at(vectors, windows[place + i, column], back[:, :, None] * used.T)
    return [vectors, filters, hidden.T @ error, error.sum(axis=0)]


def train_on(docs: DataFrame, per_language: int = 500) -> ByteConvNet | None:
    """Sample labelled passages with Spark and fit the network on them."""
    return train([tuple(r) for r in labelled_windows(docs, per_language).collect()])


def language_of(net: ByteConvNet | None, text: Column) -> Column:
    """A struct (lang_pred, score) for a text column."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        index, score = net.classify(texts)
        names = pa.array(net.languages).take(pa.array(index))
        return pa.StructArray.from_arrays([names, pa.array(score)], names=["lang_pred", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    net = train_on(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(net, F.col("text")).alias("_found")).select(
        "doc_id", "held_out", "_found.lang_pred", "_found.score")
