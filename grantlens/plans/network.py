"""The network of inventors who share patents.

Two inventors are linked when they are on one patent; a link weighs as much as
the number of patents they share. The links themselves are never listed for the
scores: what an inventor gets from a patent is the sum over its whole team minus
the own share, so one sum per patent serves all its members, however many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators import with_sorted_position
from grantlens.sources.tables import staged

DAMPING = 0.85
RELATIVE_ERROR = 5e-5
STEPS_BETWEEN_CHECKS = 4


def team_members(patent_inventors: DataFrame) -> DataFrame:
    """``patent_id``, ``inventor_id`` and ``others`` (the size of the rest of the
    team), once each, for patents with at least two inventors."""
    members = patent_inventors.where("patent_id is not null").select("patent_id", "inventor_id").distinct()
    sizes = members.groupBy("patent_id").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    return members.join(sizes, "patent_id")


def co_inventor_counts(members: DataFrame) -> DataFrame:
    """``inventor_id`` and ``co_inventors``, the number of different people on
    joint patents. The people of an inventor's largest patent are counted by its
    size; only those of the others are listed, and looked up in the largest."""
    largest = members.groupBy("inventor_id").agg(
        F.max_by("patent_id", F.struct("others", "patent_id")).alias("largest"), F.max("others").alias("of_largest")
    )
    further = members.join(largest, "inventor_id").where("patent_id <> largest").select("patent_id", "inventor_id", "largest")
    people = members.select("patent_id", F.col("inventor_id").alias("other"))
    met = further.join(people, "patent_id").where("other <> inventor_id").select("inventor_id", "largest", "other").distinct()
    in_largest = people.withColumnRenamed("patent_id", "largest")
    added = met.join(in_largest, ["largest", "other"], "left_anti").groupBy("inventor_id").agg(F.count(F.lit(1)).alias("added"))
    return largest.join(added, "inventor_id", "left").select(
        "inventor_id", (F.col("of_largest") + F.coalesce("added", F.lit(0))).alias("co_inventors")
    )


def influence_scores(members: DataFrame, damping: float = DAMPING, error: float = RELATIVE_ERROR) -> DataFrame:
    """``inventor_id`` and ``score``: the solution of score(i) = (1 - damping) / N
    + damping x sum over linked j of score(j) x weight(i, j) / all weights of j,
    each score within the relative ``error``.

    Links go both ways, so Chebyshev steps apply, which need about a third of the
    plain ones. What a step would still change bounds the distance to the
    solution: divided by an inventor's weights, it shrinks by ``damping`` from
    step to step. The scores are stored after every step.
    """
    state = staged(
        members.groupBy("inventor_id").agg(F.sum("others").alias("weights"), F.count(F.lit(1)).alias("patents")), "influence"
    )
    people = state.count()
    if not people:
        return state.select("inventor_id", F.lit(0.0).alias("score"))
    rest = (1 - damping) / people
    state = state.select("*", F.lit(1 / people).alias("score"), F.lit(0.0).alias("before"))
    factor, step = 2.0, 0
    while True:
        share = (F.col("score") / F.col("weights")).alias("share")
        teams = members.join(state.select("inventor_id", share), "inventor_id").groupBy("patent_id").agg(F.sum("share").alias("team"))
        given = members.join(teams, "patent_id").groupBy("inventor_id").agg(F.sum("team").alias("given"))
        plain = F.lit(rest) + damping * (F.col("given") - F.col("patents") * F.col("score") / F.col("weights"))
        factor = 1.0 if step == 0 else 1 / (1 - damping**2 * factor / 4)
        state = staged(
            state.join(given, "inventor_id").withColumn("plain", plain).select(
                "inventor_id",
                "weights",
                "patents",
                (factor * (F.col("plain") - F.col("before")) + F.col("before")).alias("score"),
                F.col("score").alias("before"),
                (F.abs(F.col("plain") - F.col("score")) / F.col("weights")).alias("change"),
                F.col("plain").alias("plain"),
            ),
            "influence",
        )
        factor = 2.0 if step == 0 else factor
        step += 1
        if step % STEPS_BETWEEN_CHECKS == 0:
            change, most = state.agg(F.max("change"), F.max(F.col("weights") / F.col("plain"))).first()
            # "plain" is one plain step past the scores that "change" speaks of.
            if change * damping / (1 - damping) * most <= error:
                return state.select("inventor_id", F.col("plain").alias("score"))
        state = state.drop("change", "plain")


def numbered(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` with numbers for ``patent_id`` and ``inventor_id``, and the
    ``inventor_id`` of every ``number``. The steps move every member several
    times, and numbers take far less room than ids."""
    people = with_sorted_position(members.select("inventor_id").distinct(), [F.col("inventor_id")], "number")
    patents = with_sorted_position(members.select("patent_id").distinct(), [F.col("patent_id")], "patent")
    people = staged(people.select("inventor_id", F.col("number").cast("int")), "people")
    rows = members.join(people, "inventor_id").join(patents, "patent_id")
    return rows.select(F.col("patent").cast("int").alias("patent_id"), F.col("number").alias("inventor_id"), F.col("others").cast("int")), people


def co_inventor_influence(patent_inventors: DataFrame, inventors: DataFrame) -> DataFrame:
    """Every inventor with a joint patent: ``inventor_id``, ``name``,
    ``co_inventors`` and ``score``. Scores sum to 1."""
    members, people = numbered(staged(team_members(patent_inventors), "team_members"))
    members = staged(members, "numbered_members")
    found = influence_scores(members).join(co_inventor_counts(members), "inventor_id").withColumnRenamed("inventor_id", "number")
    scores = found.join(people, "number")
    return scores.join(inventors.select("inventor_id", "name"), "inventor_id", "left").select(
        "inventor_id", "name", "co_inventors", "score"
    )
