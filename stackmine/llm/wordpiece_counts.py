"""Token counts by greedy longest match, in linear time and without building the tokens.

Words are runs of characters other than ASCII white space.  Each is matched with one space
before it, as the vocabulary stores tokens that open a word.  The vocabulary's trie has a
failure link and a popped-token count on every node: when no child fits the next byte, the
tokens that the link closes are counted and matching goes on at its target.  Each byte is
read once, and all words of a batch advance together.

The vocabulary must hold every single byte, so each word has a count.  Null texts and texts
without words have 0 tokens.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stackmine.llm.byte_bpe import rank_file, read_ranks
from stackmine.llm.pair_table import PairTable
from stackmine.llm.texts import text_slices
from stackmine.llm.words import kept_in_worker
from stackmine.sources.tables import read_table

ROOT = 0


class LongestMatch:
    """A trie in arrays: children by (node, byte), failure links and popped-token counts."""

    def __init__(self, vocabulary: list[bytes]):
        children: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in vocabulary:
            node = ROOT
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_token.append(False)
                node = children[node][byte]
            is_token[node] = True
        if len(children[ROOT]) < 256 or not all(is_token[n] for n in children[ROOT].values()):
            raise ValueError("the vocabulary must hold every single byte")
        fail, popped = [ROOT] * len(children), [0] * len(children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if is_token[node]:  # the whole path is the longest token
                    popped[node] = 1
                    continue
                link, count = fail[parent], popped[parent]
                while byte not in children[link]:
                    count += popped[link]
                    link = fail[link]
                fail[node], popped[node] = children[link][byte], count
        edges = np.array([(n, b, c) for n, to in enumerate(children) for b, c in to.items()])
        self.children = PairTable(edges[:, 0], edges[:, 1], edges[:, 2])
        self.fail, self.popped = np.array(fail, np.int32), np.array(popped, np.int64)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        longest_first = -sizes[order]
        node, total = np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        for place in range(int(sizes.max(initial=0))):
            active = np.searchsorted(longest_first, -place)  # words of more than ``place`` bytes
            byte = data[starts[:active] + place]
            after = self.children.find(node[:active], byte)
            while len(stuck := np.flatnonzero(after < 0)):
                total[stuck] += self.popped[node[stuck]]
                node[stuck] = self.fail[node[stuck]]
                after[stuck] = self.children.find(node[stuck], byte[stuck])
            node[:active] = after
        while len(stuck := np.flatnonzero(node)):
            total[stuck] += self.popped[node[stuck]]
            node[stuck] = self.fail[node[stuck]]
        out = np.empty_like(total)
        out[order] = total
        return out


class WordCounts:
    """Sums of word counts, through a bounded cache of words."""

    def __init__(self, vocabulary: list[bytes], limit: int = 400_000):
        self.match, self.limit, self.known = LongestMatch(vocabulary), limit, {}

    def of_texts(self, texts: list[str]) -> list[int]:
        if len(self.known) > self.limit:
            self.known.clear()
        cut = [text.encode().split() for text in texts]
        fresh = list(set().union(*cut).difference(self.known))
        self.known.update(zip(fresh, self.match.counts([b" " + w for w in fresh]).tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in cut]


def token_count(spark: SparkSession, vocabulary: list[bytes], text: Column) -> Column:
    """The number of longest-match tokens in a text column."""
    shared = spark.sparkContext.broadcast(vocabulary)  # one vocabulary file, whatever the corpus size
    key = uuid.uuid4().hex

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = kept_in_worker(key, lambda: WordCounts(shared.value))
        for texts in batches:
            yield pa.array([n for part in text_slices(texts) for n in counts.of_texts(part)], pa.int64())

    return count(text)


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document."""
    vocabulary = sorted(read_ranks(rank_file(tokenizer_dir)))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_count(spark, vocabulary, F.col("text")).alias("n_tokens"))
