"""A Merkle manifest of a dataset: one digest for all of it, and for every record
the proof that it belongs there.

Records are leaves, in the order of their ids, of one tree per source; the sources'
roots are the leaves of the last tree. Up to 16 neighbours make a node. Leaves find
their places by rank queries on bitmaps (:mod:`.id_bitmaps`), so no source is sorted,
and each level is a grouping by place into arrays of slots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.id_bitmaps import with_places
from grantlens.operators.positions import with_sorted_position
from grantlens.sources.tables import staged

FAN = 16


def record_digest(*fields: Column) -> Column:
    """The SHA-256, in hexadecimal digits, of the fields' UTF-8 forms, each after
    its length in bytes and a colon; a null is a minus sign."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _climb(nodes: DataFrame, most: int, finish: Callable[[DataFrame], DataFrame], carried: list[str]) -> DataFrame:
    """``carried`` columns of the ``nodes`` (``tree``, ``place``, ``size``,
    ``digest``) with ``path`` and the columns that ``finish`` adds to their roots.

    ``most`` is the largest ``size``, which is the number of nodes in a tree. A path
    holds for each level, from the node up, the joined digests ``before`` and
    ``after`` in its group. Only groups of nodes are joined with what lies above. A
    tree of one node is its own root."""
    kept = [c for c in carried if c not in ("tree", "digest")]
    slot = F.struct((F.col("place") % FAN).alias("slot"), "digest", *kept)
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("group")).agg(
        F.array_sort(F.collect_list(slot)).alias("slots"), F.first("size").alias("size")
    )
    grouped = staged(grouped, "manifest_level")
    whole = F.sha2(F.array_join("slots.digest", ""), 256)
    parents = grouped.select(
        "tree",
        F.col("group").alias("place"),
        F.ceil(F.col("size") / FAN).alias("size"),
        F.when(F.col("size") > 1, whole).otherwise(F.col("slots")[0]["digest"]).alias("digest"),
    )
    more = -(-most // FAN)
    above = _climb(parents, more, finish, ["tree", "place"]) if more > 1 else finish(parents)
    above = above.withColumnsRenamed({"tree": "_tree", "place": "_place", "path": "_path"})
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("group") == F.col("_place"))
    digests = F.col("slots.digest")
    spread = grouped.join(above, same).select("*", F.posexplode("slots").alias("at", "node"))
    around = F.struct(
        F.array_join(F.slice(digests, 1, F.col("at")), "").alias("before"),
        F.array_join(F.slice(digests, F.col("at") + 2, FAN), "").alias("after"),
    )
    path = F.when(F.col("size") > 1, F.concat(F.array(around), "_path")).otherwise(F.col("_path"))
    own = [F.col("tree") if c == "tree" else F.col("node")[c].alias(c) for c in carried]
    rest = [c for c in above.columns if c not in ("_tree", "_place", "_path")]
    return spread.select(*own, path.alias("path"), *rest)


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``path``.

    ``leaves`` has ``tree`` (the source), ``id`` (a whole number), ``digest`` and
    other columns that are passed on, unless one has an added column's name. Sources
    are ordered by their UTF-8 bytes, null first; rows without an id come first in
    their source; rows that repeat an id each have a leaf, in the order of the
    digests. An empty table gives an empty result.
    """
    others = [c for c in leaves.columns if c not in ("tree", "id", "digest", "subroot", "root", "path")]
    packed = F.struct(F.lit(None).cast("int").alias("_"), *others).alias("others")
    ranked = staged(with_places(leaves.select("tree", "id", "digest", packed), "digest"), "manifest_leaves")
    most = ranked.agg(F.max("size")).first()[0] or 0
    no_path = F.array().cast("array<struct<before:string,after:string>>").alias("path")

    def to_root(subroots: DataFrame) -> DataFrame:
        order = [F.col("tree").asc_nulls_first()]
        placed = staged(with_sorted_position(subroots.select("tree", "digest"), order), "manifest_roots")
        count = placed.count()
        nodes = placed.select(
            F.lit(0).alias("tree"),
            (F.col("position") - 1).alias("place"),
            F.lit(count).cast("long").alias("size"),
            "digest",
            F.col("tree").alias("source"),
        )
        found = _climb(nodes, count, lambda top: top.select("tree", "place", no_path, F.col("digest").alias("root")), ["source", "digest"])
        return found.select(
            F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root"
        )

    found = _climb(ranked, most, to_root, ["tree", "id", "digest", "others"])
    return found.select("tree", "id", "digest", *[F.col("others")[c].alias(c) for c in others], "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All digests of a path, level by level, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to along ``path``."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))
