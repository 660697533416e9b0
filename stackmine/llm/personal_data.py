"""Personal data in texts: fixed patterns, and a classifier trained by weak supervision.

Email and IP addresses, card numbers and phone numbers in their usual notation always count.
Other notations (``jane at example dot com``, national phone numbers, names) are only candidates.
Six labelers vote on every candidate and on the fixed finds: two by patterns, two by gazetteers,
two by the words and signs around it.  Expectation-maximisation over the votes of the whole corpus
estimates how reliable each labeler is and how likely each candidate is personal data.  A logistic
model learns these beliefs from votes, notation and neighbouring words, and decides.

Positions count code points, with an exclusive end.  Null and empty texts have no spans.  Each row
is judged on its own, so repeated rows have equal spans.  All searches take linear time, also in
texts that are one long run of digits or letters.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StructType

from stackmine.llm.components import written
from stackmine.llm.texts import text_slices
from stackmine.session import run_dir
from stackmine.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "name")
FOUND = ArrayType(StructType().add("start", "integer").add("kind", "integer").add("stop", "integer").add("fixed", "boolean")
                  .add("traits", ArrayType(IntegerType())))
LABELERS = 6
TRAITS = 160  # always 1, the votes, the kind, then hashed notation and neighbours
TRAINING_SPANS = 20_000

# Given names common in English, German, French and Spanish, and forms of address.
GIVEN_NAMES = """Anna Antonio Barbara Carlos Carmen Charles Christine Daniel David Elizabeth Emma Francisco Hans
    Isabelle James Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Manuel Maria Marie Martin Mary Michael
    Miguel Monika Nathalie Patricia Peter Philippe Pierre Robert Sabine Sarah Sophie Stefan Susan Thomas William""".split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sra Don Doña".split()
# Words that announce a kind of personal data, and words that announce other numbers.
CUES = {
    "email": "email mail e-mail contact write correo courriel kontakt",
    "ip": "ip host server address client adresse dirección",
    "card": "card visa mastercard credit karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon tel. téléphone teléfono handy móvil whatsapp",
    "name": "name dear sincerely regards signed von author hello liebe cher querido",
}
OTHER_CUES = """version release isbn issn doi page pages order invoice article figure table chapter section id ref number
    total bestellung rechnung seite commande facture pedido factura página""".split()
CARD_ISSUERS = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
DOMAINS = "com org net edu gov info io de fr es uk eu ch at it nl".split()

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[+0-9][-+ ().0-9]{6,}")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPELLED = re.compile(r"[\w.+-]{1,64} ?[(\[]?\bat\b[)\]]? ?[\w-]{1,64}(?: ?[(\[]?\bdot\b[)\]]? ?[\w-]{1,64}){1,4}", re.I)
PERSON = re.compile(rf"(?:{'|'.join(TITLES + GIVEN_NAMES)})\.?(?: [A-ZÀ-Þ][\w'-]{{1,40}}){{1,2}}")
DATE = re.compile(r"(?:[0-9]{4}[-.][0-9]{1,2}[-.][0-9]{1,2}|[0-9]{1,2}[-.][0-9]{1,2}[-.][0-9]{4})(?![0-9])")
USUAL_PHONE = re.compile(r"\+[0-9].*|(?:\(0?[0-9]{2,4}\)|0[0-9]{2,4}|[0-9]{3})[ .-]?[0-9]{3,4}(?:[ .-]?[0-9]{2,4}){1,3}")


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def fixed_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found by their @."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, (last := domain.end())
        at = text.find("@", max(at + 1, last))


def fixed_numbers(text: str, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
    """IP addresses, cards and phones (as kind, start, stop) in a stretch of numeric signs."""
    for chain in DOTTED.finditer(text, start, stop):
        parts, at = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in four):
                yield 1, at, end
            at = end + 1
    for run in DIGITS.finditer(text, start, stop):
        number = digits_of(run.group()) if len(run.group()) < 40 else ""
        if 14 <= len(number) <= 19 and passes_luhn(number):
            yield 2, *run.span()
    for run in INTERNATIONAL.finditer(text, start, stop):
        if 10 <= len(digits_of(run.group())) <= 15:
            yield 3, *run.span()


def spans_of(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind, stop, fixed) of all fixed finds, and of candidates that overlap none of them."""
    fixed = [(start, 0, stop, True) for start, stop in fixed_emails(text)]
    weak = []
    for run in NUMERIC.finditer(text):
        found = [(start, kind, stop, True) for kind, start, stop in fixed_numbers(text, *run.span())]
        fixed += found
        body = run.group().rstrip(" ().+-")
        if not found and len(body) < 40 and 7 <= (count := len(digits_of(body))) <= 19:
            weak.append((run.start() - (text[run.start() - 1:run.start()] == "("), 2 if count > 12 else 3, run.start() + len(body), False))
    if "dot" in text or "DOT" in text:
        weak += [(m.start(), 0, m.end(), False) for m in SPELLED.finditer(text)]
    weak += [(m.start(), 4, m.end(), False) for m in PERSON.finditer(text) if not text[max(m.start() - 1, 0):m.start()].isalnum()]
    fixed.sort()
    starts, ends, free = [s[0] for s in fixed], [0, *accumulate((s[2] for s in fixed), max)], []
    for span in sorted(weak):
        if max(ends[bisect_left(starts, span[2])], free[-1][2] if free else 0) <= span[0]:
            free.append(span)
    return sorted(fixed + free)


def votes_on(text: str, start: int, kind: int, stop: int, fixed: bool) -> list[int]:
    """Each labeler's vote: 1 for personal data, -1 against it, 0 for no opinion."""
    span, name = text[start:stop], KINDS[kind]
    number, words = digits_of(span), re.findall(r"[\w.-]+", text[max(start - 40, 0):start].lower())[-4:]
    pattern = 1 if fixed else -1 if kind == 2 else 0
    notation = -1 if DATE.search(span) else {"phone": 1 if USUAL_PHONE.fullmatch(span) else -1,
                                             "card": 1 if len(number) in (15, 16) else -1}.get(name, 1)
    members = {"email": re.split(r"\W+", span.lower())[-1] in DOMAINS, "ip": not span.startswith(("0.", "10.", "127.", "192.168.")),
               "card": number.startswith(CARD_ISSUERS), "phone": number[:1] == "0" or span[0] in "+(",
               "name": any(w in GIVEN_NAMES for w in span.split())}
    filler = -1 if kind in (2, 3) and (len(set(number)) < 3 or number in "01234567890123456789") else 0
    cue = -1 if any(w.rstrip(".") in OTHER_CUES for w in words) else int(any(w in CUES[name].split() for w in words))
    around = text[max(start - 1, 0):start] + text[stop:stop + 1]
    glued = -1 if any(c.isalnum() or c in "/_=$€%" for c in around) else 0
    return [pattern, notation, 1 if members[name] else -1, filler, cue, glued]


def traits_of(text: str, start: int, kind: int, stop: int, votes: list[int]) -> list[int]:
    """Numbers of the traits that a span has."""
    first = 1 + 3 * LABELERS + len(KINDS)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", text[start:min(stop, start + 80)]))
    before = re.findall(r"\w+", text[max(start - 40, 0):start].lower())[-1:]
    hashed = [f"shape {kind} {shape}", f"before {kind} {before}", f"after {kind} {text[stop:stop + 1]}"]
    return [0, *(3 * i + v + 2 for i, v in enumerate(votes)), 1 + 3 * LABELERS + kind,
            *(first + zlib.crc32(h.encode()) % (TRAITS - first) for h in hashed)]


@arrow_udf(FOUND)
def candidate_spans(texts: pa.Array) -> pa.Array:
    """All fixed finds and candidates of each text, with their traits."""
    return pa.array([[(*s, traits_of(text, *s[:3], votes_on(text, *s))) for s in spans_of(text)]
                     for part in text_slices(texts) for text in part], to_arrow_type(FOUND))


def beliefs(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The log-odds that spans with these votes are personal data, by expectation-maximisation.

    A labeler is described by how often it votes for spans that are, and for spans that aren't;
    both start from a few imagined votes in which it is right two times out of three.
    """
    odds = votes.sum(axis=1).astype(float)
    for _ in range(200):
        sure = 1 / (1 + np.exp(-odds))
        before, odds = odds, np.zeros(len(votes))
        for kind in np.unique(kinds):
            of = kinds == kind
            odds[of] = np.log(((sure * counts)[of].sum() + 1) / (((1 - sure) * counts)[of].sum() + 1))
        for vote in votes.T:
            yes, no = vote > 0, vote < 0
            for side, share in ((yes, (20, 10)), (no, (10, 20))):
                true = (counts * sure)[side].sum() + share[0]
                false = (counts * (1 - sure))[side].sum() + share[1]
                odds[side] += np.log(true / ((counts * sure)[yes | no].sum() + 30) * ((counts * (1 - sure))[yes | no].sum() + 30) / false)
        odds = np.clip(odds, -30, 30)
        if np.abs(odds - before).max() < 1e-6:
            break
    return odds


def train(traits: np.ndarray, sure: np.ndarray, turns: int = 30) -> np.ndarray:
    """Weights of a logistic model for rows of trait numbers and the belief in each, by Newton's method."""
    rows = np.zeros((len(traits), TRAITS))
    np.put_along_axis(rows, traits, 1.0, axis=1)
    weights = np.zeros(TRAITS)
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.eye(TRAITS)
        weights += np.linalg.solve(bend, rows.T @ (sure - guess) - weights)
    return weights


def train_on(found: DataFrame, limit: int = TRAINING_SPANS) -> np.ndarray:
    """Learn from the spans of all texts; the logistic model from at most about ``limit`` of them.

    Votes are counted over the whole corpus.  There are at most 3^6 combinations per kind.
    """
    spans = found.select(F.explode("found").alias("s")).select("s.*")
    votes = spans.groupBy("kind", F.slice("traits", 2, LABELERS).alias("votes")).count().collect()
    if not votes:
        return np.zeros(TRAITS)
    cast = np.array([r.votes for r in votes]) - 3 * np.arange(LABELERS) - 2
    counts = np.array([r["count"] for r in votes], float)
    odds = dict(zip(((r.kind, *r.votes) for r in votes), beliefs(cast, np.array([r.kind for r in votes]), counts)))
    part = min(limit / counts.sum(), 1.0)
    chosen = spans.where(F.pmod(F.xxhash64("start", "stop", "traits"), F.lit(1 << 30)) < int(part * (1 << 30))) if part < 1 else spans
    sample = [(r.kind, r.traits) for r in chosen.select("kind", "traits").collect()]
    sure = np.array([odds[kind, *traits[1:LABELERS + 1]] for kind, traits in sample])
    return train(np.array([t for _, t in sample]).reshape(len(sample), -1), 1 / (1 + np.exp(-sure))) if sample else np.zeros(TRAITS)


def personal_data(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, spans) for rows with a ``doc_id`` and a ``text``.

    A span has a start, a kind (its number in KINDS), a stop, and whether a fixed pattern found it;
    spans are sorted.  The table of candidates goes to ``path``, a new folder that all executors share.
    """
    found = written(docs.select("doc_id", candidate_spans("text").alias("found")), path)
    weights = F.array(*[F.lit(float(w)) for w in train_on(found)])
    score = lambda s: F.aggregate(s["traits"], F.lit(0.0), lambda total, t: total + F.get(weights, t))
    kept = F.filter("found", lambda s: s["fixed"] | (score(s) > 0))
    return found.select("doc_id", F.transform(kept, lambda s: s.dropFields("traits")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind, start and end with colons, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def personal_data_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Personal data of all documents: counts and a digest of the fixed finds, and all spans."""
    rows = personal_data(read_table(spark, folder, "documents"), out or run_dir(spark, "personal_data"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return rows.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
