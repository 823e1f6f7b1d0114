"""What is new in patents before it has a class: words and phrases on the rise, and
classes that come together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.plans.prior_art import WORD

HISTORICAL, RECENT = "year BETWEEN 2000 AND 2014", "year >= 2015"


def phrases(text: Column, longest: int = 3) -> Column:
    """The runs of one to ``longest`` successive words of ``text``, in lower case and
    joined by single spaces."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))

    def runs(found: Column, length: int) -> Column:
        starts = F.when(F.size(found) >= length, F.sequence(F.lit(1), F.size(found) - length + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(found, i, length), " "))

    # As a lambda's argument, the words are looked for once and not for each run.
    return F.transform(F.array(words), lambda found: F.concat(*[runs(found, n) for n in range(1, longest + 1)]))[0]


def emerging_terms(patents: DataFrame, least: int = 50) -> DataFrame:
    """The phrases that at least ``least`` patents since 2015 use in their title or
    abstract: ``term``, ``recent_patents``, ``historical_patents`` (2000 to 2014),
    ``first_year`` and ``growth``, the change of their share among all patents.

    A patent's phrases are made distinct within its row, and counts are added up per
    task before the shuffle, however common a phrase is.
    """
    dated = patents.where("year is not null")
    historical, recent = dated.agg(F.count_if(F.expr(HISTORICAL)), F.count_if(F.expr(RECENT))).first()
    terms = F.array_distinct(F.concat(phrases(F.col("title")), phrases(F.col("abstract"))))
    found = dated.select("year", F.explode(terms).alias("term")).groupBy("term").agg(
        F.count_if(F.expr(RECENT)).alias("recent_patents"), F.count_if(F.expr(HISTORICAL)).alias("historical_patents"), F.min("year").alias("first_year")
    )
    growth = F.col("recent_patents") * F.lit(float(historical)) / (F.greatest("historical_patents", F.lit(1)) * F.lit(float(recent)))
    return found.where(F.col("recent_patents") >= least).withColumn("growth", growth)


def technology_convergence(cpc: DataFrame, patent_years: DataFrame) -> DataFrame:
    """Pairs of CPC subclasses that share patents: ``subclass_a``, ``subclass_b``,
    the patents with both and their lift (how many times more than by chance) from
    2000 to 2014 (``historical_``) and since 2015 (``recent_``).

    Pairs are formed within a patent's own set of subclasses, of which the scheme has
    under a thousand, and counted per task before the shuffle.
    """
    classes = cpc.where("cpc_subclass is not null").groupBy("patent_id").agg(F.sort_array(F.collect_set("cpc_subclass")).alias("classes"))
    dated = classes.join(patent_years.where(f"{HISTORICAL} OR {RECENT}").select("patent_id", "year"), "patent_id")
    both = [F.count_if(F.expr(HISTORICAL)).alias("historical"), F.count_if(F.expr(RECENT)).alias("recent")]
    all_historical, all_recent = dated.agg(*both).first()
    single = dated.select("year", F.explode("classes").alias("subclass")).groupBy("subclass").agg(*both)
    firsts = dated.select("year", "classes", F.posexplode("classes").alias("at", "subclass_a"))
    pairs = firsts.select("year", "subclass_a", F.explode(F.slice("classes", F.col("at") + 2, F.size("classes"))).alias("subclass_b"))
    found = pairs.groupBy("subclass_a", "subclass_b").agg(*both)
    for side in "ab":
        own = single.select(F.col("subclass").alias(f"subclass_{side}"), F.col("historical").alias(f"historical_{side}"), F.col("recent").alias(f"recent_{side}"))
        found = found.join(own, f"subclass_{side}")

    def lift(period: str, patents: int) -> Column:
        chance = F.nullif(F.col(f"{period}_a") * F.col(f"{period}_b"), F.lit(0))
        return (F.col(period) * F.lit(float(patents)) / chance).alias(f"{period}_lift")

    return found.select(
        "subclass_a", "subclass_b", F.col("historical").alias("historical_patents"), F.col("recent").alias("recent_patents"),
        lift("historical", all_historical), lift("recent", all_recent),
    )
