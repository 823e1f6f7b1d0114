"""Boolean trigram queries from regular expressions.

:func:`trigram_query` reads what a pattern's parts can match. Runs of parts
with few possible strings must appear in every match, so the trigrams of one
of those strings must be in any text that matches. Letters are lower-cased on
both sides, which can only add candidates.
"""

from __future__ import annotations

from re import _parser as pattern_parser
from typing import Any

MOST_STRINGS = 12

#: All of these clauses must hold; a clause holds if all trigrams of one of its sets are there.
Query = list[set[frozenset[str]]]


def _strings(part: tuple[Any, Any]) -> set[str] | None:
    """The strings that one parsed part can match, or None if they are many."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        options = [_joined(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _joined(value[2])
        return None if inner is None else inner | {""}
    return None


def _joined(parts: Any) -> set[str] | None:
    found = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """The query of ``pattern``; empty if no trigram is mandatory."""
    runs: list[set[str]] = [{""}]
    for part in pattern_parser.parse(pattern):
        more = _strings(part)
        if more is None:
            runs.append({""})
        elif len(runs[-1]) * len(more) > MOST_STRINGS:
            runs.append(more)
        else:
            runs[-1] = {a + b for a in runs[-1] for b in more}
    clauses = [{frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run} for run in runs]
    return [clause for clause in clauses if frozenset() not in clause]
