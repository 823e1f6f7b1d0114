"""Mixing sources to target weights by capped water-filling.

Every source is to give words in proportion to its weight, but none more than
``max_epochs`` times what it has. Sources at that cap are clamped and the
excess is shared by the others in proportion to their weights until none is
above. A source's target is then met by whole repetitions of all its documents
and one more of as many documents, in a seeded order, as still fit; the last
of them is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.sources.tables import staged

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"
KEY_BUCKETS = 4096
#: Tables with a row for each source are broadcast up to so many rows.
BROADCAST_SOURCES = 100_000


def word_list(text: Column) -> Column:
    """The words of ``text`` between ASCII blanks; none for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def fill_to_caps(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``weight`` (above 0) and
    ``source_size``: together ``share`` times all sizes, each at most
    ``max_epochs`` times its own.

    In the order of cap per weight, the clamped sources come first. The level
    that the others reach is the highest one that any number of clamped
    sources gives, so one pass over this small table (a row per source) finds
    what repeated clamping and sharing would.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), "source")
    clamped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    goal = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    levels = sources.withColumn("_level", (goal - clamped) / weights_left)
    level = F.max("_level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(cap, level * F.col("weight"))).drop("_level")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point and null last, ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] | DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The columns of ``docs`` (renamed where they clash: see below) with
    ``size``, ``source_size``, ``target`` and ``taken``, in words.

    ``weights``: given to the sources in turn, or a table of ``source`` and
    ``weight`` that lists every source once. Columns of ``docs`` that have one
    of the four names are replaced. A null text has no words; null is a
    source of its own; rows equal in id and text are treated alike; an empty
    table gives an empty result. Sizes are written to the shared work folder.
    """
    added = ["size", "source_size", "target", "taken"]
    given = [F.col(c) for c in docs.columns if c not in added]
    own = docs.select(
        F.struct(*given).alias("_row"),
        F.col(source_col).alias("_source"),
        F.size(word_list(F.col(text_col))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_key"),
    )
    sizes = staged(own.select("_source", "size", "_key"), "sizes")
    totals = sizes.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    if isinstance(weights, DataFrame):
        asked = weights.select(F.col("source").alias("_asked"), F.col("weight").cast("double"))
        weighted = totals.join(asked, F.col("source").eqNullSafe(F.col("_asked"))).drop("_asked")
    else:
        weighted = cycled_weights(totals, weights)
    targets = fill_to_caps(weighted, share, max_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = staged(
        targets.withColumn("_whole", whole).withColumn(
            "_rest", F.greatest(F.floor(F.col("target") - F.col("_whole") * F.col("source_size")), F.lit(0))
        ),
        "targets",
    )
    few = targets.count() <= BROADCAST_SOURCES
    cuts = _last_taken(sizes, targets, few).withColumnRenamed("_source", "_cut_source")
    by_source = targets.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left").select(
        F.col("source").alias("_of"), "source_size", "target", "_whole", "_cut", "_part"
    )
    extra = (
        F.when(F.col("_key") < F.col("_cut"), F.col("size"))
        .when(F.col("_key") == F.col("_cut"), F.floor(F.col("size") * F.col("_part")))
        .otherwise(0)
    )
    return (
        own.join(F.broadcast(by_source) if few else by_source, F.col("_source").eqNullSafe(F.col("_of")))
        .withColumn("taken", F.col("_whole") * F.col("size") + extra)
        .select("_row.*", *added)
    )


def _last_taken(sizes: DataFrame, targets: DataFrame, few: bool) -> DataFrame:
    """For each source the key up to which documents are taken once more,
    ``_cut``, and the part of that last document, ``_part``.

    Sizes are summed by ranges of keys first, so only the documents of one
    range of each source are put in order. ``few``: the sources may be broadcast.
    """
    width = 2**64 // KEY_BUCKETS
    ranged = sizes.withColumn("_range", F.floor(F.col("_key") / F.lit(float(width))))
    rest = targets.select(F.col("source").alias("_of"), "_rest")

    def crossing(sums: DataFrame, key: str) -> DataFrame:
        """The first row of each source at which the running sum passes the rest."""
        running = F.sum("_sum").over(Window.partitionBy("_source").orderBy(key))
        passed = sums.withColumn("_after", running).withColumn("_before", F.col("_after") - F.col("_sum"))
        return passed.where((F.col("_before") <= F.col("_rest")) & (F.col("_after") > F.col("_rest")))

    by_range = ranged.groupBy("_source", "_range").agg(F.sum("size").alias("_sum"))
    first = crossing(by_range.join(rest, F.col("_source").eqNullSafe(F.col("_of"))), "_range").select(
        F.col("_source").alias("_of"), F.col("_range").alias("_at"), (F.col("_rest") - F.col("_before")).alias("_rest")
    )
    inside = ranged.join(F.broadcast(first) if few else first, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_at")))
    by_key = inside.groupBy("_source", "_key", "_rest").agg(F.sum("size").alias("_sum"))
    return crossing(by_key, "_key").select(
        "_source", F.col("_key").alias("_cut"), ((F.col("_rest") - F.col("_before")) / F.col("_sum")).alias("_part")
    )


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its ``count``-th word, with its line breaks and
    other blanks as they are. The text must have more words than that."""
    rest = F.element_at(F.split(F.ltrim(text, F.lit(BLANKS)), BLANK_RUN, (count + 1).cast("int")), -1)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(rest)), F.lit(BLANKS))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] | DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """The mix itself, with the columns of ``docs``, whatever their names: a row for
    each whole repetition of a document and one, with its first words, for a part.
    Documents that the mix takes no word of, empty ones included, are left out. See
    :func:`plan_mix` for the options."""
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("doc")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"), whole)
    planned = plan_mix(rows, weights, id_col="id", **options).where("taken > 0")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    text = F.when(words < F.col("size"), first_words(F.col("text"), words)).otherwise(F.col("text"))
    repeated = planned.withColumn("copy", F.explode(copies)).withColumn("text", text)
    return repeated.select(*[F.col("text" if c == text_col else f"doc.`{c}`").alias(c) for c in docs.columns])
