"""Block-pair comparison of rows within buckets, without emitting all pairs.

Rows of a bucket are split into query blocks and database blocks of bounded
size.  Every query block meets every database block of its bucket in one
group of ``applyInPandas``, where NumPy scores the block pair and keeps only
what the caller selects (the top k per query, or pairs above a threshold).
A bucket holding a third of all rows therefore becomes many bounded groups,
never one large task, and only the selected pairs leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackmine.operators.common import scalar_row

PAIR_SCHEMA = "query string, other string, score double"


def _blocks(n: F.Column, rows: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(n / F.lit(float(rows)))).cast("int")


def block_pairs(rows: DataFrame, bucket: str | None, key: str, payload: str,
                select: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame],
                block_rows: int = 2048, query: str | None = None, database: str | None = None
                ) -> DataFrame:
    """Score query rows against database rows of the same bucket, block by block.

    ``rows`` holds ``bucket`` (``None``: all rows form one bucket), ``key``
    (string) and ``payload`` (array of numbers); ``query`` and ``database``
    name boolean role columns (every row plays both roles when omitted).  ``select(q_keys, q_mat, d_keys, d_mat)``
    returns a frame with the ``PAIR_SCHEMA`` columns; it should skip a row
    paired with itself.

    Small buckets share a pandas group (hashed into as many groups as the
    replicated rows need at ``block_rows`` per group), so millions of tiny
    buckets cost a few thousand Python calls, not millions.
    """
    q = F.col(query) if query else F.lit(True)
    d = F.col(database) if database else F.lit(True)
    if bucket is None:
        return _single_bucket_pairs(rows, key, payload, select, block_rows, q, d)
    base = rows.select(F.col(bucket).cast("string").alias("bucket"), F.col(key).alias("key"),
                       F.col(payload).alias("payload"), q.alias("is_q"), d.alias("is_d"))
    sizes = base.groupBy("bucket").agg(
        F.count_if("is_q").alias("nq"), F.count_if("is_d").alias("nd"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_q") & F.col("is_d")).alias("nb"))
    # A bucket whose only possible pair is a row with itself yields nothing.
    sizes = sizes.where((F.col("nq") > 0) & (F.col("nd") > 0)
                        & ~((F.col("n") == 1) & (F.col("nb") == 1))).select(
        "bucket", "nq", "nd", _blocks(F.col("nq"), block_rows).alias("bq"),
        _blocks(F.col("nd"), block_rows).alias("bd"))
    total = scalar_row(sizes.agg(F.sum(F.col("nq") * F.col("bd") + F.col("nd") * F.col("bq"))
                                 .alias("t"))).get("t") or 0
    groups = max(1, math.ceil(total / (2 * block_rows)))
    sized = base.join(sizes, "bucket").withColumn(
        "grp", F.pmod(F.xxhash64("bucket"), F.lit(groups)).cast("int"))
    return _pairs_of_blocks(sized, select)


def _single_bucket_pairs(rows, key, payload, select, block_rows, q, d) -> DataFrame:
    """All rows in one bucket: the block counts are scalars, so no join is needed."""
    base = rows.select(F.lit("0").alias("bucket"), F.col(key).alias("key"),
                       F.col(payload).alias("payload"), q.alias("is_q"), d.alias("is_d"))
    n = scalar_row(base.agg(F.count_if("is_q").alias("nq"), F.count_if("is_d").alias("nd")))
    bq = max(1, math.ceil((n.get("nq") or 0) / block_rows))
    bd = max(1, math.ceil((n.get("nd") or 0) / block_rows))
    sized = base.select("*", F.lit(bq).alias("bq"), F.lit(bd).alias("bd"), F.lit(0).alias("grp"))
    return _pairs_of_blocks(sized, select)


def _pairs_of_blocks(sized: DataFrame, select) -> DataFrame:
    """Replicate rows to their block pairs and score each pair in pandas."""
    h = F.xxhash64("key")
    as_query = sized.where("is_q").select(
        "grp", "bucket", F.pmod(h, F.col("bq")).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("bd") - 1)).alias("db"),
        F.lit(True).alias("side_q"), "key", "payload")
    as_db = sized.where("is_d").select(
        "grp", "bucket", F.explode(F.sequence(F.lit(0), F.col("bq") - 1)).alias("qb"),
        F.pmod(h, F.col("bd")).cast("int").alias("db"),
        F.lit(False).alias("side_q"), "key", "payload")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, g in pdf.groupby("bucket", sort=False):
            qs = g[g["side_q"]]
            ds = g[~g["side_q"]]
            if qs.empty or ds.empty:
                continue
            qm = np.vstack(qs["payload"].to_numpy())
            dm = np.vstack(ds["payload"].to_numpy())
            out = select(qs["key"].to_numpy(), qm, ds["key"].to_numpy(), dm)
            if out is not None and not out.empty:
                parts.append(out)
        if not parts:
            # An empty pandas result does not convert to Arrow here; emit one
            # null row instead and drop it below.
            return pd.DataFrame({"query": [None], "other": [None], "score": [np.nan]})
        return pd.concat(parts, ignore_index=True)

    return (as_query.unionByName(as_db).groupBy("grp", "qb", "db")
            .applyInPandas(run, PAIR_SCHEMA).where(F.col("query").isNotNull()))


def top_k_selector(k: int) -> Callable:
    """Keep each query's ``k`` best-scoring others, never itself.

    Every other tied with the k-th score is kept too, so a final ranking can
    break ties by key exactly."""

    def select(qk, qm, dk, dm) -> pd.DataFrame:
        scores = qm @ dm.T
        scores[qk[:, None] == dk[None, :]] = -np.inf
        kk = min(k, dm.shape[0])
        kth = -np.partition(-scores, kk - 1, axis=1)[:, kk - 1]
        keep = (scores >= kth[:, None]) & np.isfinite(scores)
        i, j = np.nonzero(keep)
        return pd.DataFrame({"query": qk[i], "other": dk[j], "score": scores[i, j].astype(float)})

    return select


def threshold_selector(threshold: float, score: Callable[[np.ndarray, np.ndarray], np.ndarray]
                       ) -> Callable:
    """Keep pairs ``query < other`` whose score is at least ``threshold``."""

    def select(qk, qm, dk, dm) -> pd.DataFrame:
        s = score(qm, dm)
        keep = (s >= threshold) & (qk[:, None] < dk[None, :])
        i, j = np.nonzero(keep)
        return pd.DataFrame({"query": qk[i], "other": dk[j], "score": s[i, j].astype(float)})

    return select
