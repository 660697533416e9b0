"""Searching a text for many literal words at once."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F


def shared_stems(words: list[str], length: int = 4) -> dict[str, list[str]]:
    """The words, grouped by a short piece that all words of a group contain.

    The piece that most of the remaining words share makes the next group.
    """
    left, groups = set(words), {}
    while left:
        pieces = Counter(p for w in left for p in {w[i:i + length] for i in range(max(1, len(w) - length + 1))})
        stem = min(pieces, key=lambda p: (-pieces[p], p))
        groups[stem] = sorted(w for w in left if stem in w)
        left.difference_update(groups[stem])
    return groups


def words_in(text: Column | str, words: list[str]) -> Column:
    """Those of the literal ``words`` that occur in the text, in no set order; none for null.

    A group of words is searched for only if the text holds the piece that they share, so a
    text is searched for a few dozen pieces and not for hundreds of words.
    """
    text = F.col(text) if isinstance(text, str) else text
    groups = [F.struct(F.lit(stem).alias("stem"), F.array(*[F.lit(w) for w in group]).alias("words"))
              for stem, group in shared_stems(words).items()]
    if not groups:
        return F.array().cast("array<string>")
    near = F.filter(F.array(*groups), lambda g: text.contains(g["stem"]))
    return F.flatten(F.transform(near, lambda g: F.filter(g["words"], lambda w: text.contains(w))))
