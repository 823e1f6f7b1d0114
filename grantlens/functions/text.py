"""Text expressions: missing-value tokens, person and assignee names, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that stand for a missing value in the raw extracts. These are the
# default missing-value markers of the common CSV tooling the extracts are
# produced with; matching is exact and case-sensitive, with no trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """Null when ``col`` equals one of ``tokens`` exactly, else ``col``."""
    if not tokens:
        return col
    return F.when(~col.isin(*tokens), col)


def null_if_token_sql(name: str, tokens=NULL_TOKENS) -> Column:
    """:func:`null_if_token` for the column called ``name``, built from one
    SQL expression (cheaper to construct for wide tables)."""
    if not tokens:
        return F.col(name)
    quoted = "`" + name.replace("`", "``") + "`"
    listed = ", ".join(_sql_string(t) for t in tokens)
    return F.expr(f"CASE WHEN {quoted} IN ({listed}) THEN NULL ELSE {quoted} END")


def strip_unicode_space(col: Column) -> Column:
    """Remove Unicode white space (no-break and ideographic spaces included)
    from both ends; inner white space is kept."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a null part counts as empty, outer
    Unicode white space is removed and an empty result is null."""
    joined = F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    return F.nullif(strip_unicode_space(joined), F.lit(""))


def assignee_name(organization: Column, first: Column, last: Column) -> Column:
    """The organisation exactly as given, else the person's full name."""
    return F.coalesce(organization, full_name(first, last))


def short_label(name: Column, width: int) -> Column:
    """The first ``width`` characters of ``name``; 'Unknown' when it is null
    or empty."""
    return F.coalesce(F.nullif(F.substring(name, 1, width), F.lit("")), F.lit("Unknown"))
