"""String column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode-aware (``trim`` keeps tabs and newlines)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or white-space-only text; the text unchanged otherwise."""
    c = col_(c)
    return F.when(strip(c) != "", c)


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(strip(col_(c)) == "", F.lit(True))


def norm_email(c: Column | str) -> Column:
    """Stripped, lower-cased address; NULL when nothing is left."""
    e = F.lower(strip(col_(c)))
    return F.when(e != "", e)


def first_non_blank(*cols: Column) -> Column:
    """The first value that is neither NULL nor empty, as stored."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def after_first_colon(c: Column | str) -> Column:
    """Everything after the first ``:`` (the whole text if there is none)."""
    parts = F.split(col_(c), ":", 2)
    return F.element_at(parts, -1)


# Unicode white space for reference SQL (RE2 syntax), as ``(?U)\s`` matches it in Spark.
WHITE_SPACE_SQL_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
BLANK_SQL_PATTERN = WHITE_SPACE_SQL_CLASS + "*"


def strip_sql(expr: str) -> str:
    """SQL text for ``strip``: leading and trailing Unicode white space removed."""
    c = WHITE_SPACE_SQL_CLASS
    return f"regexp_replace({expr}, '^{c}+|{c}+$', '', 'g')"


def blank_sql(expr: str) -> str:
    """SQL text that is true when ``expr`` is NULL, empty or white space only."""
    return f"regexp_full_match(coalesce({expr}, ''), '{BLANK_SQL_PATTERN}')"
