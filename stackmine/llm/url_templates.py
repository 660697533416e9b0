"""URL filtering with a tree of path templates and a list of rules.

Each host has a tree of path segments.  Segment values that vary, such as numbers or titles,
become the wildcard ``*``: those seen once, and those in under a twentieth of their parent's
urls with too few labelled pages for a verdict of their own.
Branches whose share of bad pages does not differ
significantly from their parent's share are merged into the wildcard too.  A template is
blocked if the share of bad pages among its labelled ones, smoothed towards the share of the
whole table, is over one half.  Rules go before the templates, the longest fitting rule first.

Urls that are null or hold no ``://`` have an empty host and path, which share one template.
Without labels every template is allowed.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackmine.llm.components import written
from stackmine.session import run_dir
from stackmine.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
VALUES = 20
STRENGTH = 20.0
DEVIATIONS = 2.6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A to Z) and the path of a url, both empty if it has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the url's path."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(f"/{start}")
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def add_templates(urls: DataFrame, path: str, prior: float) -> DataFrame:
    """Rows (host, path, bad, ...) with ``template``, the segments of the path with wildcards.

    Each level names one more segment, until no url has one left.  A url that is alone in its
    branch leaves early, as nothing there can be fixed.  Levels are written below ``path``.
    """
    # With fewer labelled pages, even pages that are all alike leave the verdict to the prior.
    enough = max(1.0, STRENGTH * abs(1 - 2 * prior))
    rows = urls.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn(
        "template", F.array().cast("array<string>"))
    done, level = [], 0
    while True:
        size = F.size("segments")
        done.append(rows.where(size <= level))
        rows = rows.where(size > level)
        if rows.isEmpty():
            break
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        counts = rows.groupBy("host", "template", "segment").agg(F.count("*").alias("n"), F.count("bad").alias("labelled"))
        totals = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
        stays = (F.col("n") * VALUES >= F.col("total")) | (F.col("labelled") >= enough)
        known = (counts.join(totals, ["host", "template"]).where((F.col("total") == 1) | (F.col("n") > 1) & stays)
                 .select("host", "template", "segment", (F.col("total") == 1).alias("alone")))
        wild = F.array(F.lit("*"))
        names = (F.when(F.col("alone"), F.array_repeat(F.lit("*"), size - level))
                 .when(~F.col("alone"), F.array("segment")).otherwise(wild))
        left = F.when(F.col("alone"), F.array().cast("array<string>")).otherwise(F.col("segments"))
        level += 1
        rows = written(rows.join(known, ["host", "template", "segment"], "left").withColumns(
            {"template": F.concat("template", names), "segments": left}).drop("alone", "segment"), f"{path}/level{level}")
    return reduce(DataFrame.unionByName, done).drop("segments")


def judge_templates(rows: DataFrame, path: str, prior: float) -> DataFrame:
    """(host, template, blocked) from rows (host, template, bad), where ``bad`` may be null.

    Long templates take many steps; every few of them are written below ``path``.
    """
    depth = rows.agg(F.max(F.size("template"))).first()[0] or 0
    trees = rows.groupBy("host", "template").agg(F.count("bad").alias("labelled"), F.sum(F.col("bad").cast("long")).alias("bad"))
    trees = trees.withColumn("bad", F.coalesce("bad", F.lit(0))).withColumn("merged", F.col("template"))
    for level in range(depth, 0, -1):
        above, branch = F.slice("merged", 1, level - 1), F.slice("merged", 1, level)
        share = lambda window: F.sum("bad").over(window) / F.greatest(F.sum("labelled").over(window), F.lit(1))
        parent, own = Window.partitionBy("host", above), Window.partitionBy("host", branch)
        trees = trees.withColumn("p", share(parent)).withColumn("q", share(own)).withColumn("n", F.sum("labelled").over(own))
        alike = F.abs(F.col("q") - F.col("p")) * F.sqrt("n") <= DEVIATIONS * F.sqrt(F.col("p") * (1 - F.col("p")))
        wild = F.concat(above, F.array(F.lit("*")), F.slice("merged", level + 1, depth))
        trees = trees.withColumn("merged", F.when((F.size("merged") >= level) & alike, wild).otherwise(F.col("merged"))).drop("p", "q", "n")
        if level % 4 == 0:
            trees = written(trees, f"{path}/merged{level}")
    whole = Window.partitionBy("host", "merged")
    purity = (F.sum("bad").over(whole) + STRENGTH * prior) / (F.sum("labelled").over(whole) + STRENGTH)
    return trees.select("host", "template", (purity > 0.5).alias("blocked"))


def filter_urls(urls: DataFrame, path: str, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) for rows (page_id, url, bad).

    ``bad`` marks known bad and good pages and is null for others.  Intermediate tables go
    below ``path``, a new folder that all executors share.
    """
    host, tail = host_and_path(F.col("url"))
    rows = urls.select("page_id", "bad", host.alias("host"), tail.alias("path"))
    rows = written(rows, f"{path}/urls")
    prior = rows.agg(F.avg(F.col("bad").cast("int"))).first()[0] or 0.0
    rows = written(add_templates(rows, path, prior), f"{path}/templates")
    judged = rows.join(judge_templates(rows, path, prior), ["host", "template"], "left")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None)) if rules else F.lit(None)
    by_tree = F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_tree).alias("verdict"), F.array_join("template", "/").alias("template"))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages (page_id, url, bad): bad if the document that a page shows is toxic or of low
    quality.  The last number in a url's path names that document."""
    shown = F.expr(r"try_cast(regexp_extract(url, '\\A[^?#]*/([0-9]{1,18})[^/0-9?#]*/?(?:[?#]|\\z)', 1) AS bigint)")
    marks = labels.groupBy(F.col("doc_id").alias("shown")).agg(F.max((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad"))
    return pages.select("page_id", "url", shown.alias("shown")).join(marks, "shown", "left").select("page_id", "url", "bad")


def url_filter_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Judge the url of every page."""
    pages = labelled_pages(read_table(spark, folder, "pages"), read_table(spark, folder, "labels"))
    return filter_urls(pages, out or run_dir(spark, "url_templates"))
