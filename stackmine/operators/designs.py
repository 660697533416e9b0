"""Graphs that are equal but for the names of their nodes.

Nodes get colours, first from their types, then again and again from their own colour and those
of their neighbours, until no colour splits any more.  Spark does this for all graphs at once.
It settles every edge whose two colours are joined completely.  What is left falls into small
connected pieces.  Each piece is named exactly: one of its nodes is marked, its colours are
refined again, and the least name over all choices of that node counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.operators.common import keyed
from stackmine.session import ensure_checkpoint_dir

COLOUR = ["h1", "h2"]


def _name(*parts) -> str:
    return blake2b(repr(parts).encode(), digest_size=16).hexdigest()


def _refined(colours: dict[str, str], edges: set[tuple[str, str]]) -> dict[str, str]:
    """Colours that no longer split when neighbours are taken into account."""
    n = 0
    while n < len(set(colours.values())):
        n = len(set(colours.values()))
        near = defaultdict(list)
        for a, b in edges:
            near[a].append(("to", colours[b]))
            near[b].append(("from", colours[a]))
        colours = {v: _name(c, sorted(near[v])) for v, c in colours.items()}
    return colours


def _pieces(nodes, edges: set[tuple[str, str]]) -> list[set[str]]:
    """The connected parts, whatever the direction of the edges."""
    near = defaultdict(list)
    for a, b in edges:
        near[a].append(b)
        near[b].append(a)
    seen, pieces = set(), []
    for start in nodes:
        if start not in seen:
            piece, todo = {start}, [start]
            while todo:
                new = set(near[todo.pop()]) - piece
                piece |= new
                todo += new
            seen |= piece
            pieces.append(piece)
    return pieces


def design_name(colours: dict[str, str], edges: set[tuple[str, str]]) -> str:
    """A name that two coloured graphs share only if they differ in nothing but node names.

    The time grows steeply for graphs in which very many nodes look alike after any one of them
    is marked, such as large strongly regular graphs.
    """
    colours = _refined(colours, edges)
    sizes = Counter(colours.values())
    joined = Counter((colours[a], colours[b]) for a, b in edges)
    open_ = {(a, b) for a, b in edges if joined[colours[a], colours[b]]
             < sizes[colours[a]] * (sizes[colours[b]] - (colours[a] == colours[b]))}
    pieces = _pieces(colours, open_)
    if len(pieces) > 1:
        owner = {v: i for i, piece in enumerate(pieces) for v in piece}
        inside = defaultdict(set)
        for a, b in open_:
            inside[owner[a]].add((a, b))
        return _name("pieces", sorted(design_name({v: colours[v] for v in piece}, inside[i]) if len(piece) > 1
                                      else colours[next(iter(piece))] for i, piece in enumerate(pieces)))
    if not open_:
        return _name("settled", sorted(colours.values()))
    _, marked = min((n, c) for c, n in sizes.items())
    return _name("marked", min(design_name({**colours, v: _name("mark", c)}, open_) for v, c in colours.items() if c == marked))


def _name_piece(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    colours = dict(zip(rows["src"], rows["src_type"])) | dict(zip(rows["dst"], rows["dst_type"]))
    return pd.DataFrame({"graph": [key[0]], "piece": [design_name(colours, set(zip(rows["src"], rows["dst"])))]})


def _hashes(*values: Column) -> list[Column]:
    """Two independent 64-bit hashes, which together name a colour."""
    return [F.xxhash64(F.lit(i), *values).alias(c) for i, c in enumerate(COLOUR)]


def _hashed_set(*values: Column) -> list[Column]:
    """Hashes of a group of distinct rows, whatever their order."""
    return [F.bit_xor(h).alias(c) for h, c in zip(_hashes(*values), ("s1", "s2"))]


def stable_colours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(graph, node, h1, h2)``: refined colours of the nodes ``(graph, node, type)``.

    Neighbours are counted per colour before they are combined, so a node with very many
    neighbours is no hot key.  All graphs take the same number of rounds, which makes their
    colours comparable.
    """
    ends = edges.select("graph", F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("other"), F.lit(True).alias("out")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("other"), F.lit(False).alias("out")))).alias("e")).select(
            "graph", "e.*").checkpoint()
    colours = nodes.select("graph", "node", *_hashes(F.col("type").isNull(), F.col("type"))).checkpoint()
    before, now = -1, 0
    while before < now:
        near = (ends.join(keyed(colours).withColumnRenamed("node", "other"), ["graph", "other"])
                .groupBy("graph", "node", "out", *COLOUR).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("graph", "node").agg(*_hashed_set(F.col("out"), F.col("h1"), F.col("h2"), F.col("n"))))
        colours = colours.join(keyed(near), ["graph", "node"]).select(
            "graph", "node", *_hashes(F.col("h1"), F.col("h2"), F.col("s1"), F.col("s2"))).checkpoint()
        before, now = now, colours.select("graph", *COLOUR).distinct().count()
    return colours


def design_keys(spark: SparkSession, nodes: DataFrame, edges: DataFrame, components) -> DataFrame:
    """``(graph, n_nodes, n_edges, design)``: graphs have equal designs only if a one-to-one
    mapping of their nodes keeps all types and edges.

    ``nodes`` are ``(graph, node, type)``, each with an edge; ``edges`` are distinct ``(graph, src,
    dst)`` without loops.  ``components`` finds the connected parts of edges ``(program, src, dst,
    src_type, dst_type)``, as ``(program, node, component)``.
    """
    ensure_checkpoint_dir(spark)
    colours = stable_colours(nodes, edges)
    cells = colours.groupBy("graph", *COLOUR).agg(F.count(F.lit(1)).alias("size"))
    sized = colours.join(keyed(cells), ["graph", *COLOUR]).select(
        "graph", "node", "size", F.concat_ws(":", *COLOUR).alias("colour"))
    end = lambda side: keyed(sized).select("graph", F.col("node").alias(side), F.col("size").alias(f"{side}_size"),
                                    F.col("colour").alias(f"{side}_type"))
    coloured = edges.join(end("src"), ["graph", "src"]).join(end("dst"), ["graph", "dst"])
    pair = ["graph", "src_type", "dst_type"]
    same = (F.col("src_type") == F.col("dst_type")).cast("int")
    partly = coloured.groupBy(*pair, "src_size", "dst_size").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") < F.col("src_size") * (F.col("dst_size") - same)).select(*pair)
    open_ = coloured.join(keyed(partly), pair, "left_semi").select(
        F.col("graph").alias("program"), "src", "dst", "src_type", "dst_type").checkpoint()
    parts = components(spark, open_).select("program", F.col("node").alias("src"), "component")
    pieces = (open_.join(keyed(parts), ["program", "src"]).groupBy("program", "component")
              .applyInPandas(_name_piece, "graph string, piece string")
              .groupBy("graph", "piece").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("graph").agg(*_hashed_set(F.col("piece"), F.col("n"))))
    whole = cells.groupBy("graph").agg(F.sum("size").alias("n_nodes"), *[
        h.alias(c) for h, c in zip(_hashed_set(F.col("h1"), F.col("h2"), F.col("size")), COLOUR)])
    counts = edges.groupBy("graph").agg(F.count(F.lit(1)).alias("n_edges"))
    return whole.join(keyed(counts), "graph").join(keyed(pieces), "graph", "left").select(
        "graph", "n_nodes", "n_edges", F.concat_ws(":", *COLOUR, "s1", "s2").alias("design"))
