"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage gets the documents that its predecessor kept, written as Parquet, and returns
documents with the same columns; the last one returns token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.llm import byte_bpe, language_id, minhash_forest, quality_trees, source_mixing
from stackmine.llm.components import written
from stackmine.llm.texts import unused
from stackmine.session import run_dir
from stackmine.sources.tables import read_table

LEAST_SCORE = 0.3
NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the network can tell: texts without a letter go, and those
    for which no language gets a probability of ``LEAST_SCORE``."""
    found = language_id.language_of(language_id.train_on(docs), F.col("text"))
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_SCORE))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the boosted trees."""
    model = quality_trees.train_on(docs, read_table(spark, folder, "labels"))
    counts = unused(docs.columns, "_counts")
    column = lambda name: F.col(f"{counts}.{name}")
    kept = (docs.withColumn(counts, quality_trees.document_statistics("text"))
            .where(~quality_trees.fails_base_rules(column("n_words"), column("n_repeat_words")))
            .where(quality_trees.trees_keep(model, 0.3, [column(c) for c in quality_trees.COUNTS])))
    return kept.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, which share ``NEAR_PERCENT`` of their word runs."""
    return minhash_forest.keep_one_of_each(docs, run_dir(spark, "near_duplicates"), NEAR_PERCENT)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to smoothed source shares, in shuffled order."""
    return source_mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of each document, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file(os.environ["TOKENIZER_DIR"]))
    encoded = docs.select("doc_id", "source", "text", byte_bpe.encode_ids(spark, ranks, F.col("text")).alias("ids"))
    back = byte_bpe.decode_ids(spark, ranks, F.col("ids"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          (back == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), f"{out}/{number}-{uuid.uuid4().hex[:8]}")
    return docs
