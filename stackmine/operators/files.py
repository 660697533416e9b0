"""Crawled-file operators: latest versions and assignment of files to programs.

A file belongs to the program of its repository whose directory (without the
leading ``ID/``) is the longest folder prefix of the file's path; a program at
the repository root covers every path, and vendored or version-control folders
belong to no program.

Assignment is an equi-join, not a range or prefix join: each distinct folder
expands to its ancestor folders (bounded by the path depth) and joins the
programs on ``(repository, folder)``; files then take their folder's owner.
Only keys travel through these joins; content joins back once, on
``(repository, path)``, where the latest-version aggregate has already placed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackmine.functions.paths import folder_and_ancestors, is_vendored, parent_dir
from stackmine.operators.common import latest_by_key


def latest_files(source_files: DataFrame) -> DataFrame:
    """``(repository, path, crawled_at, content)`` of the latest version of every
    path: greatest ``crawled_at``, ties by greatest content."""
    return latest_by_key(source_files.select("repository", "path", "crawled_at", "content"),
                         ["repository", "path"], ["crawled_at", "content"],
                         payload=["crawled_at", "content"])


def latest_file_facts(source_files: DataFrame, facts: dict[str, Column]) -> DataFrame:
    """Per latest (repository, path): facts computed from the content at scan time.

    Only the facts travel through the shuffle, not the content.  Versions with
    equal ``crawled_at`` are exact copies of each other (the table guarantees
    it), so ordering by ``crawled_at`` and then by the facts picks the same
    version as ordering by content would.
    """
    scan = source_files.select("repository", "path", "crawled_at",
                               *[v.alias(k) for k, v in facts.items()])
    return latest_by_key(scan, ["repository", "path"], ["crawled_at", *facts],
                         payload=["crawled_at", *facts])


def program_directories(programs: DataFrame, extra: list | None = None) -> DataFrame:
    """Distinct programs as ``(repository, folder, program, *extra)``; ``folder`` is
    the directory without the leading ``ID/`` (empty for a root program)."""
    rid = F.col("repository").cast("string")
    d = F.col("directory")
    folder = (F.when(d == rid, F.lit(""))
              .when(d.startswith(F.concat(rid, F.lit("/"))),
                    F.expr("substring(directory, length(cast(repository as string)) + 2)"))
              .otherwise(d))
    return programs.select("repository", folder.alias("folder"),
                           F.col("ID").alias("program"), *(extra or [])).distinct()


def assign_files(file_keys: DataFrame, programs: DataFrame, extra: list | None = None
                 ) -> DataFrame:
    """``(repository, path, program, *extra)`` for every non-vendored file that
    belongs to a program; ties between programs of one folder go to the smallest ID.

    The owner is resolved per distinct folder, not per file: folders (far fewer
    than files, and deduplicated map-side) expand to their ancestors and
    equi-join the program folders; files then join their folder's owner, a
    many-to-one join on ``(repository, folder)``.  ``extra`` are program columns
    (such as solution and language) carried along, so later steps need no second
    join on the program."""
    extra = extra or []
    keys = file_keys.select("repository", "path", parent_dir("path").alias("dir")).where(
        ~is_vendored("path"))
    dirs = keys.select("repository", "dir").distinct()
    cands = dirs.select("repository", "dir", F.explode(folder_and_ancestors("dir")).alias("folder"))
    programs_by_folder = program_directories(programs, extra)
    names = programs_by_folder.columns[3:]
    matched = cands.join(programs_by_folder, ["repository", "folder"])
    best = matched.groupBy("repository", "dir").agg(
        F.min(F.struct((-F.length("folder")).alias("depth"), F.col("program"),
                       *[F.col(c) for c in names])).alias("b"))
    owners = best.select("repository", "dir", F.col("b.program").alias("program"),
                         *[F.col(f"b.{c}").alias(c) for c in names])
    return keys.join(owners, ["repository", "dir"]).select(
        "repository", "path", "program", *names)


def program_files(source_files: DataFrame, programs: DataFrame, extra: list | None = None
                  ) -> DataFrame:
    """``(repository, path, program, *extra, content)`` of the latest version of
    every file that belongs to a program."""
    latest = latest_files(source_files)
    owners = assign_files(latest, programs, extra)
    return latest.join(owners, ["repository", "path"]).select(
        "repository", "path", *owners.columns[2:], "content")
