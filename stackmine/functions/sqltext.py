"""SQL text fragments shared by the reference SQL of the jobs.

The reference SQL restates, in plain SQL over the raw tables, what a job
returns; the tests run it in DuckDB and compare.  These fragments spell out
the shared rules once: missing tokens, list text, the accepted time forms and
the latest version of a crawled file.
"""

from __future__ import annotations

from stackmine.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing(c: str) -> str:
    """True when ``c`` is null or a missing token."""
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def null_if_missing(c: str) -> str:
    return f"(CASE WHEN {missing(c)} THEN NULL ELSE {c} END)"


_ITEM = "(?:'[^']*'|\"[^\"]*\")"
_LIST = rf"^\[\s*(?:{_ITEM}\s*(?:,\s*{_ITEM}\s*)*)?\]$"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def decode_list(c: str) -> str:
    """Items of well-formed list text, or null."""
    return (f"(CASE WHEN regexp_matches({c}, {_lit(_LIST)}) THEN "
            f"list_transform(regexp_extract_all({c}, {_lit(_ITEM)}), "
            f"lambda x: substr(x, 2, length(x) - 2)) END)")


def nonempty_list(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '[]')"


_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|\+00:00)?$"


def parse_time(c: str) -> str:
    """Timestamp of the accepted time forms (UTC), or null."""
    return (f"(CASE WHEN regexp_matches({c}, {_lit(_TIME)}) THEN "
            f"try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), "
            f"'%Y-%m-%d %H:%M:%S') END)")


def vendored(path: str) -> str:
    return f"list_has_any(string_split({path}, '/'), ['node_modules', '.git'])"


LATEST_FILES = """latest_files AS (
  SELECT repository, path, crawled_at, content FROM (
    SELECT *, row_number() OVER (PARTITION BY repository, path
                                 ORDER BY crawled_at DESC, content DESC) AS rn
    FROM source_files) WHERE rn = 1)"""

PROGRAM_FOLDERS = f"""program_folders AS (
  SELECT DISTINCT repository, ID AS program,
         {null_if_missing('solution')} AS solution, {null_if_missing('language')} AS language,
         {nonempty_list('testing')} AS tested,
         CASE WHEN directory = CAST(repository AS VARCHAR) THEN ''
              WHEN starts_with(directory, CAST(repository AS VARCHAR) || '/')
              THEN substr(directory, length(CAST(repository AS VARCHAR)) + 2)
              ELSE directory END AS folder
  FROM programs)"""

PROGRAM_FILES = f"""{LATEST_FILES},
{PROGRAM_FOLDERS},
matched AS (
  SELECT f.repository, f.path, f.content, p.program, p.solution, p.language, p.tested,
         row_number() OVER (PARTITION BY f.repository, f.path
                            ORDER BY length(p.folder) DESC, p.program) AS rn
  FROM latest_files f JOIN program_folders p
    ON f.repository = p.repository AND (p.folder = '' OR starts_with(f.path, p.folder || '/'))
  WHERE NOT {vendored('f.path')}),
program_files AS (SELECT repository, path, content, program, solution, language, tested
                  FROM matched WHERE rn = 1)"""

BASKETS = f"""{PROGRAM_FILES},
owners AS (SELECT DISTINCT program, repository, solution, language, tested FROM program_files),
hits AS (
  SELECT DISTINCT f.program, a.resource_type, a.provider
  FROM program_files f JOIN (SELECT DISTINCT solution, language, raw_type, resource_type, provider
                             FROM resource_aliases) a
    ON a.solution = f.solution AND a.language = f.language AND contains(f.content, a.raw_type)),
baskets AS (
  SELECT o.program, o.repository, o.solution, o.language, o.tested,
         coalesce(list_sort(list(DISTINCT h.resource_type) FILTER (WHERE h.resource_type IS NOT NULL)),
                  []::VARCHAR[]) AS basket
  FROM owners o LEFT JOIN hits h ON h.program = o.program
  GROUP BY o.program, o.repository, o.solution, o.language, o.tested)"""
