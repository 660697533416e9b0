"""Personal data: fixed patterns against plain regular expressions, and planted notations.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pytest

from stackmine.llm import personal_data as pd_

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number):
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(number))) % 10 == 0


def fixed_by_hand(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, m.end()))
    return sorted(found)


def test_fixed_finds_equal_plain_patterns():
    rng = np.random.default_rng(1)
    pieces = ["a", "é", "@", "@b.c", ".", "1", "25", "256", "0", " ", "-", "+", "+1", "(", ")", "4111 1111 1111 1111", "1.2.3.4",
              "378282246310005", "x.y", "\n", "_%", "5555-5555-5555-4444", "01234", "+49 30 1234567"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces, rng.integers(1, 25)))
        assert [s[:3] for s in pd_.spans_of(text) if s[3]] == fixed_by_hand(text), text


@pytest.mark.parametrize("text", ["1" * 400_000, "a" * 400_000, "a@" * 200_000, "1." * 200_000, "+1" * 200_000, "1 " * 200_000, "(" * 400_000,
                                  "dot at " * 60_000, "dot" + "a" * 400_000, "Anna " * 80_000, "a@b.c " * 60_000 + "030 1234567 x" * 10_000])
def test_long_runs_take_linear_time(text):
    start = time.process_time()
    pd_.spans_of(text)
    assert time.process_time() - start < 8


def test_other_notations_are_learned_from_votes(spark, scratch):
    rng = np.random.default_rng(2)
    words = ["plain", "words", "without", "any", "meaning", "here"]
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    wanted = [lambda: f"phone (030) 555-{number(4)}", lambda: f"call 0{number(3)} {number(3)} {number(4)}",
              lambda: f"write jane{number(2)} at example dot com", lambda: f"signed Maria {rng.choice(['Roe', 'Doe', 'Poe'])}"]
    fixed = [lambda: f"mail j{number(2)}@example.org", lambda: f"tel +1 212 555 {number(4)}", lambda: "card 4111 1111 1111 1111"]
    others = [lambda: f"order {number(9)}", lambda: f"version 2.{number(2)}.{number(5)}", lambda: f"on 2021-03-1{number(1)} 10", lambda: "invoice 4111 1111 1111 1112"]
    texts, kinds = [], []
    for i in range(600):
        group, makers = [(0, wanted), (1, fixed), (2, others)][i % 3]
        texts.append(" ".join([*rng.choice(words, 6), makers[i // 3 % len(makers)](), *rng.choice(words, 6)]))
        kinds.append(group)
    texts += [None, "", " ", "é" * 9, texts[0]]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, start int").write.parquet(os.path.join(scratch, "documents.parquet"))
    result = pd_.personal_data_job(spark, scratch, os.path.join(scratch, "found"))
    assert result.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    found = {r.doc_id: r for r in result.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        base = fixed_by_hand(text or "")
        assert list(found[i])[1:5] == [sum(s[1] == k for s in base) for k in range(4)]
        listed = ",".join(f"{pd_.KINDS[k]}:{a}:{b}" for a, k, b in base)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(found[i].spans.split(",")) or not listed
    hits = [np.mean([bool(found[i].spans) for i in range(600) if kinds[i] == k]) for k in range(3)]
    assert hits[0] > 0.9 and hits[1] == 1 and hits[2] < 0.1, hits
    assert not any(found[i].spans for i in range(600, 604)) and found[604].spans == found[0].spans


def test_corpus_without_candidates(spark, scratch):
    docs = spark.createDataFrame([(1, "nothing"), (2, None)], "doc_id long, text string")
    assert [r.spans for r in pd_.personal_data(docs, os.path.join(scratch, "a")).collect()] == [[], []]
    assert pd_.personal_data(docs.limit(0), os.path.join(scratch, "b")).count() == 0
