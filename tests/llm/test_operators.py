"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, vectors and urls here are made up for the tests, odd ones included.
"""

from __future__ import annotations

import collections
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stackmine.llm import (byte_bpe, language_id, minhash_forest, quality_embeddings, quality_trees, source_mixing,
                           token_files, url_templates, vector_dedup, wordpiece_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\t", "word", "a   b \n \n c", "don't  stop", "é" * 300, "ab" * 400, "x" * 5000, "日本語 123 ###",
       "one two three one two three", "line\nline\n\nline", "a\x1cb\x85c", "<|endoftext|>"]
# The last columns are called like results and helper columns of the operators.
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, score double, _order long, node long"


def frame(spark, texts, langs=None, sources=None):
    rows = [(i, t, langs and langs[i], sources and sources[i], None, 0.5, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, words, size):
    return " ".join(rng.choice(words, size))


def test_language_of_unseen_texts(spark):
    rng = np.random.default_rng(1)
    words = {"en": ["the", "with", "thing", "house", "which"], "de": ["der", "nicht", "schön", "straße", "und"]}
    langs = [l for l in words for _ in range(40)]
    docs = frame(spark, [prose(rng, words[l], 50) for l in langs], langs)
    net = language_id.train_on(docs)
    unseen = frame(spark, [prose(rng, words[l], 300) for l in langs] + ODD).select(
        "doc_id", language_id.language_of(net, F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    found = {r.doc_id: r for r in unseen}
    assert [found[i].lang_pred for i in range(80)] == langs
    assert [found[80 + i].lang_pred for i in range(4)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in unseen)
    assert language_id.train_on(docs.limit(0)) is None


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    rng = np.random.default_rng(2)
    texts = ODD + ["".join(rng.choice(["a", "th", " ", "  ", "\n", "1", "'s", "é", "!"], 40)) for _ in range(200)]
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = frame(spark, texts).select("doc_id", byte_bpe.encode_ids(spark, ranks, F.col("text")).alias("ids"))
    rows = ids.select("*", byte_bpe.decode_ids(spark, ranks, F.col("ids")).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back).decode() == (texts[r.doc_id] or "")


def test_quality_embeddings_tell_unseen_texts_apart(spark):
    rng = np.random.default_rng(3)
    good = lambda: prose(rng, ["clear", "words", "make", "good", "text"], 80)
    bad = lambda: prose(rng, ["click", "here!!", "$$$", "now", "###"], 80)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    docs = frame(spark, [good() if i % 2 else bad() for i in range(80)])
    model = quality_embeddings.train([tuple(r) for r in quality_embeddings.labelled_texts(docs, labels).collect()])
    score = quality_embeddings.quality_score(model, F.col("text"))
    rows = frame(spark, [good() if i % 2 else bad() for i in range(40)] + ODD).select("doc_id", score.alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.doc_id % 2) for r in rows if r.doc_id < 40)
    assert all(0 <= r.s <= 1 for r in rows)
    assert quality_embeddings.train([]) is None


def statistics_by_hand(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, covered, lines, repeated = collections.Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)]


def test_quality_trees(spark):
    rng = np.random.default_rng(4)
    texts = ODD + [prose(rng, ["a", "b", "c#", "d\n", "e"], 30) for _ in range(50)]
    rows = quality_trees.judge_quality(frame(spark, texts), None).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [r[c] for c in quality_trees.COUNTS[:5]] == statistics_by_hand(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept == (not r.base_failed)
    x = rng.random((600, len(quality_trees.DIRECTIONS)))
    y = (x[:, 2] + 0.2 * rng.random(600) < 0.6).astype(float)
    model = quality_trees.train(x[:400], y[:400])
    assert ((model.scores(x[400:]) > 0.5) == y[400:]).mean() > 0.9
    for feature, direction in enumerate(quality_trees.DIRECTIONS):
        if direction:
            more = x.copy()
            more[:, feature] += rng.random(600)
            assert (direction * (model.scores(more) - model.scores(x)) >= -1e-12).all()


def test_token_files_hold_ids_in_document_order(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = ODD * 3
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(frame(spark, texts).repartition(5), definition, 2, path)
    rows = token_files.read_token_files(spark, path).select("*", token_files.ids_crc32("ids").alias("crc")).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_longest_match_counts(spark):
    vocabulary = sorted(byte_bpe.read_ranks(byte_bpe.rank_file()))
    known, longest = set(vocabulary), max(map(len, vocabulary))

    def greedy(word):
        count = at = 0
        while at < len(word):
            at = next(end for end in range(min(len(word), at + longest), at, -1) if word[at:end] in known)
            count += 1
        return count

    rows = frame(spark, ODD).select("doc_id", wordpiece_counts.token_count(spark, vocabulary, F.col("text")).alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {i: sum(greedy(b" " + w.encode()) for w in WORD.findall(t or "")) for i, t in enumerate(ODD)}


def test_mixing_reaches_target_shares(spark):
    sources = ["big"] * 3000 + ["small"] * 300 + [None] * 300 + ["unwanted"] * 50
    docs = frame(spark, ["text"] * len(sources), sources=sources)
    mixed = source_mixing.mix_sources(docs, {"big": 1.0, "small": 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and set(counts) == {"big", "small"}
    assert abs(counts["small"] / sum(counts.values()) - 0.75) < 0.03 and abs(sum(counts.values()) - len(sources)) < 300
    smooth = {r.source for r in source_mixing.mix_sources(docs).groupBy("source").count().collect()}
    assert smooth == {"big", "small", None, "unwanted"}
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_poisson_tables(spark):
    rates = spark.createDataFrame([("a", 0.3), ("b", 4.0), ("c", 2000.0)], "source string, rate double")
    for r in source_mixing.poisson_tables(rates).join(rates, "source").collect():
        steps = np.diff([0, *r.bounds])
        counts = r["first"] + np.arange(len(steps))
        assert abs((steps * counts).sum() - r.rate) < 1e-6 * r.rate + 1e-9
        assert abs((steps * (counts - r.rate) ** 2).sum() - r.rate) < 1e-6 * r.rate + 1e-9


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, scratch, percent):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(500)]
    texts = list(ODD)
    for size in (30, 60, 200):
        for _ in range(6):
            base = rng.choice(words, size)
            for edits in (0, 0, 1, 2, 5):
                copy = base.copy()
                copy[rng.integers(0, size, edits)] = "changed"
                texts.append(" ".join(copy).upper() if edits == 1 else "  ".join(copy))
    base = rng.choice(words, 200)
    for i in range(150):  # a family whose members lie on both sides of the threshold
        copy = base.copy()
        copy[rng.integers(0, 200, 2 + i % 3)] = f"own{i}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = minhash_forest.near_duplicates(frame(spark, texts), os.path.join(scratch, "a"), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    nameless = F.when(F.col("doc_id") > 3, F.col("doc_id"))
    docs = frame(spark, ["same text"] * 6 + ["other"]).withColumn("doc_id", nameless)
    kept = minhash_forest.keep_one_of_each(docs.union(docs), os.path.join(scratch, "b"), percent)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 6}


def test_rows_with_shared_or_missing_ids_are_judged_by_their_texts(spark, scratch):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (0, b + " end"), (None, a + " end"), (None, c), (None, c + " end"), (2, None), (2, "")]
    kept = minhash_forest.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(scratch, "k"), 80)
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == 5 and {(1, a), (0, b + " end"), (2, None), (2, "")} < set(found)
    assert [i for i, t in found if t in (c, c + " end")] == [None]


def test_near_duplicate_vectors(spark, scratch):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(20, 16))
    vectors = [(base[i % 20] + rng.normal(size=16) * 0.05 * (i % 4)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), os.path.join(scratch, "v")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(300) % 3
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label > 0)
    np.fill_diagonal(linked, False)
    group = np.arange(300)
    for _ in range(20):
        group = np.minimum(group, np.where(linked, group, 300).min(axis=1))
    assert [found[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(300)] == group.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_url_rules_and_templates(spark, scratch):
    urls = [(None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"), ("https://A.NET", "a.net", "", None, "allow"),
            ("https://a.net/x?y=/z", "a.net", "/x", "net/", "block"), ("http://www.Example.net/en/1", "www.example.net", "/en/1", "example.net/en/", "allow"),
            ("http://notexample.com/de/1#a", "notexample.com", "/de/1", None, "allow"), ("x://b.org/fr/?://c.net/", "b.org", "/fr/", "org/fr/", "allow")]
    rows = [(i, u[0], None) for i, u in enumerate(urls)]
    rows += [(1000 + i, f"http://site.com/{'spam' if i % 2 else 'news'}/{i}", bool(i % 2) if i < 150 else None) for i in range(200)]
    found = {r.page_id: r for r in url_templates.filter_urls(
        spark.createDataFrame(rows, "page_id long, url string, bad boolean"), os.path.join(scratch, "u")).collect()}
    assert [tuple(found[i])[1:5] for i in range(len(urls))] == [u[1:] for u in urls]
    assert {(r.template, r.verdict) for r in found.values() if r.page_id >= 1000} == {("spam/*", "block"), ("news/*", "allow")}


def url_verdicts(spark, scratch, urls):
    """The verdicts of labelled urls (url, bad), in their order."""
    rows = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id long, url string, bad boolean")
    return [r.verdict for r in url_templates.filter_urls(rows, os.path.join(scratch, "u")).orderBy("page_id").collect()]


def test_small_sections_of_a_host_get_their_own_verdict(spark, scratch):
    urls = [(f"http://site.com/part{i % 25}/{i}", i % 25 == 7) for i in range(1000)]
    assert url_verdicts(spark, scratch, urls) == ["block" if bad else "allow" for _, bad in urls]


def test_url_branches_below_a_date_get_their_own_verdict(spark, scratch):
    urls = [(f"http://site.com/2021/05/{i % 2 + 10}/{'casino' if i % 4 < 2 else 'news'}/{i}", i % 4 < 2) for i in range(400)]
    urls += [("http://site.com/" + "a/" * 9, False), ("http://other.com/" + "b/" * 40, False)]
    assert url_verdicts(spark, scratch, urls) == ["block" if bad else "allow" for _, bad in urls]


@pytest.mark.parametrize("size", [0, 120])
def test_pipeline_stages_keep_the_columns(spark, scratch, size):
    import corpus_pipeline

    rng = np.random.default_rng(8)
    texts = [None, "###", *[prose(rng, [f"word{i}" for i in range(300)], 90) for _ in range(size)]][:size]
    if size:  # the last text shares 78 of 94 word runs with the third
        copy = texts[2].split()
        copy[40] = copy[87] = "changed"
        texts[-1] = " ".join(copy)
    docs = frame(spark, texts, ["en"] * size, ["s"] * size)
    spark.createDataFrame([(i, 1, 0) for i in range(size)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.written(after, os.path.join(scratch, name))
        if size and name == "near-duplicates":
            assert {r.doc_id for r in docs.collect()} == set(range(2, size - 1))
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert ids.where("NOT decodes").count() == 0 and ids.count() == docs.count()
