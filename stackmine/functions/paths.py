"""Path expressions for crawled repository files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder names whose files are vendored dependencies or version-control data.
VENDORED_SEGMENTS = ("node_modules", ".git")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Folder part of a path; empty for a file at the root."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def is_vendored(path: Column | str) -> Column:
    """True when some segment of the path is exactly ``node_modules`` or ``.git``."""
    return F.arrays_overlap(F.split(_col(path), "/"),
                            F.array(*[F.lit(s) for s in VENDORED_SEGMENTS]))


def extension(path: Column | str) -> Column:
    """Lower-cased text after the last dot of the last segment.

    Null when the segment has no dot or its only dot starts it.
    """
    seg = last_segment(path)
    dot = F.length(seg) - F.locate(".", F.reverse(seg)) + 1
    return F.when((F.locate(".", F.reverse(seg)) > 0) & (dot > 1),
                  F.lower(F.substring_index(seg, ".", -1)))


def ancestor_dirs(path: Column | str) -> Column:
    """Every folder that contains the file, as an array: ``""`` for the root,
    then ``a``, ``a/b`` ... up to the file's own folder."""
    parts = F.split(_col(path), "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def folder_and_ancestors(folder: Column | str) -> Column:
    """A folder and every folder above it: ``""`` for the root, then ``a``, ``a/b``
    ... up to the folder itself (just ``[""]`` for the root)."""
    folder = _col(folder)
    parts = F.split(folder, "/")
    return F.when(folder == "", F.array(F.lit(""))).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/")))
