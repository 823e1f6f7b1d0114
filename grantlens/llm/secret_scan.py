"""Secret scans over a trigram inverted index.

Each rule's regular expression gives a Boolean trigram query. The index lists,
for every trigram that some rule needs, the documents that hold it; a rule's
candidates are the documents in the right combination of those lists, and only
they are matched against the expression. Rules without a mandatory trigram are
matched against all documents. All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, leftmost first and without
    overlap, whose group ``group`` has at least ``least`` characters.
    ``ignore_case`` concerns ASCII letters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    ignore_case: bool = False

    @property
    def java(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
        True,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)


def postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The inverted index: a row (``trigram``, ``id``) for each document that
    holds the trigram, in either case."""
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The documents that a rule's trigram query leaves: ``id`` and the kinds
    of those rules. A document's entries are brought together, which
    intersects the lists; there are no more of them than indexed trigrams."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))

    def all_held(trigrams: frozenset[str]) -> Column:
        return reduce(and_, [F.array_contains("held", t) for t in sorted(trigrams)])

    def passes(rule: Rule) -> Column:
        clauses = trigram_query(rule.pattern)
        return reduce(and_, [reduce(or_, [all_held(t) for t in sorted(c, key=sorted)]) for c in clauses])

    kinds = F.array_compact(F.array(*[F.when(passes(rule), F.lit(rule.kind)) for rule in rules]))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's findings in ``text``: an array of (start, place, kind, end),
    in code points, the end exclusive. What lies between the matches gives
    their places."""
    matches = F.regexp_extract_all(text, F.lit(rule.java), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.java), F.lit(rule.group))
    between = F.split(text, rule.java, -1)
    spans = "array<struct<start:int,place:int,kind:string,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("found"))

    def step(done: Column, row: Column) -> Column:
        first = done["at"] + F.length(row["between"])
        end = first + F.length(row["match"])
        span = F.struct(first.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(row["value"]) >= rule.least, F.concat(done["found"], F.array(span)))
        return F.struct(end.alias("at"), kept.otherwise(done["found"]).alias("found"))

    rows = F.arrays_zip(between.alias("between"), matches.alias("match"), values.alias("value"))
    matched = F.filter(rows, lambda row: row["match"].isNotNull())
    return F.aggregate(matched, start, step, lambda done: done["found"])


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, place, kind, end) by
    start, then by the place of the rule in ``rules``.

    A null text holds none. Rows with the same id, or with none, share their
    candidates and are matched one by one, so each gets its own findings. A
    column of ``docs`` named ``secrets`` is replaced.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    given = [F.col(c) for c in docs.columns if c != "secrets"]
    own = docs.select(F.struct(*given).alias("_row"))
    text = F.coalesce(F.col("_row")[text_col], F.lit(""))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    if indexed:
        needed = sorted({t for r in indexed for clause in trigram_query(r.pattern) for s in clause for t in s})
        listed = candidates(postings(docs, needed, id_col, text_col), indexed)
        listed = listed.select(F.col("id").alias("_id"), F.col("kinds").alias("_kinds"))
        own = own.join(listed, F.col("_row")[id_col].eqNullSafe(F.col("_id")), "left")
    found = []
    for place, rule in enumerate(rules):
        if rule in indexed:
            worth = F.array_contains("_kinds", rule.kind)
        else:
            worth = text.rlike(rule.java)
        found.append(F.when(worth, rule_spans(text, rule, place)).otherwise(none))
    return own.select("_row.*", F.array_sort(F.concat(*found)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(secrets: Column, kind: str) -> Column:
    """How many of the findings are of ``kind``."""
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with each finding, or run of overlapping findings, replaced."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    rest = F.aggregate(secrets, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)
