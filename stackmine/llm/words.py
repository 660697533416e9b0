"""Cutting texts at spaces into parts that byte-level BPE encodes independently."""

from __future__ import annotations

import re
from collections.abc import Callable

# A space with white space on both sides (or at the end) belongs to one run with them.
WHITE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")


class WordCache:
    """Token ids of texts, as little-endian 32-bit buffers, through a bounded word cache.

    The split pattern of byte-level BPE starts a new piece at a space that stands before or
    after a character other than white space.  A text can therefore be cut there, and each
    word needs encoding once only.  Texts with longer runs of white space are encoded whole.
    ``encode_parts`` gets such parts of texts, most of which start with a space.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode_parts, self.limit = encode_parts, limit
        self.known: dict[str, bytes] = {}
        self.marks = dict(zip(".,", encode_parts([".", ","])))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known.clear()
        # A text's first word has no space before it; a space behind its key tells it apart.
        cut = [None if WHITE_RUN.search(t) else t.replace(" ", "  ", 1).split(" ") for t in texts]
        for words in cut:
            if words:
                words[0:2] = [words[0] + " "]
        fresh = set().union(*filter(None, cut)).difference(self.known)
        # A full stop or comma after a letter is a piece of its own.
        marked = [w for w in fresh if w[-1:] in self.marks and w[-2:-1].isalpha()]
        fresh = list(fresh.difference(marked).union(w[:-1] for w in marked).difference(self.known))
        if fresh:
            parts = [w[:-1] if w.endswith(" ") else " " + w for w in fresh]
            self.known.update(zip(fresh, self.encode_parts(parts)))
        self.known.update((w, self.known[w[:-1]] + self.marks[w[-1]]) for w in marked)
        get = self.known.__getitem__
        return [b"".join(map(get, words)) if words else self.encode_parts([text])[0]
                for text, words in zip(texts, cut)]


KEPT: dict[object, object] = {}


def kept_in_worker(key: object, build: Callable[[], object]) -> object:
    """The object that this Python worker built for ``key``; later tasks reuse it."""
    if key not in KEPT:
        KEPT.clear()
        KEPT[key] = build()
    return KEPT[key]
