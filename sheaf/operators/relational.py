"""Relational building blocks: ranking, pairing, lookups and set helpers.

All of them are declarative DataFrame plans.  None collects rows to the
driver, and none hints a broadcast: Spark broadcasts a join side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
execution re-checks that with run-time sizes), which is the size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``pos_col``.

    ``orderBy`` directly followed by ``limit`` plans as a distributed
    take-ordered (each partition keeps its best k, then one merge of at most
    k rows per partition), so no full sort or single-partition step happens
    before the limit.  Numbering then runs over the k surviving rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))


def cooccurring_pairs(members: DataFrame, group: str, member: str,
                      carry: Sequence[str] = (), least: int = 1,
                      members_per_task: int = 5000) -> DataFrame:
    """Pairs of members sharing a group, smaller member id first.

    Each membership row pairs with every row of the same group whose member is
    larger, so repeated membership rows multiply.  Rows are first collapsed to
    ``(group, member, multiplicity)`` and the pair weight is the product of
    multiplicities, which gives the same counts without emitting one output
    row per repeated row.  Columns in ``carry`` are per-group attributes taken
    along from the left side.

    Pairs that add up to less than ``least`` over all groups may be missing:
    members that cannot reach it with anyone are dropped before pairing.  A
    group of more than ``members_per_task`` members is paired in so many parts.

    Output: ``group, member1, member2, pair_rows, *carry``.
    """
    collapsed = (members.groupBy(group, member, *carry)
                 .agg(F.count(F.lit(1)).alias("_n")))
    groups = collapsed.groupBy(group).agg(F.count(F.lit(1)).alias("_size"), F.max("_n").alias("_most"))
    if least > 1:
        # With its most repeated partner in every group a member shares this much at best.
        reach = (collapsed.join(groups.where(F.col("_size") > 1), group).groupBy(member)
                 .agg(F.sum(F.col("_n") * F.col("_most")).alias("_reach")))
        collapsed = collapsed.join(reach.where(F.col("_reach") >= least), member, "left_semi")
    parts = groups.where(F.col("_size") > members_per_task).select(
        group, F.ceil(F.col("_size") / members_per_task).cast("int").alias("_parts"))
    split = collapsed.join(parts, group, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    a = split.withColumn("_part", F.pmod(F.xxhash64(member), "_parts").cast("int")).alias("a")
    b = split.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).alias("b")
    joined = a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}"))
                    & (F.col("a._part") == F.col("b._part"))
                    & (F.col(f"a.{member}") < F.col(f"b.{member}")), "inner")
    return joined.select(F.col(f"a.{group}").alias(group),
                         F.col(f"a.{member}").alias("member1"),
                         F.col(f"b.{member}").alias("member2"),
                         (F.col("a._n") * F.col("b._n")).alias("pair_rows"),
                         *[F.col(f"a.{c}").alias(c) for c in carry])


def latest_by_key(df: DataFrame, key: Sequence[str] | str, order: str,
                  value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    A partial aggregate per partition keeps only the current best row per key
    before the shuffle, so a hot key costs one row per partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols], F.col(order).alias("_o")),
                    F.col(order))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols],
                      F.col("_best._o").alias(order))



def keep_first_direction(edges: DataFrame, src: str, dst: str,
                         order: Sequence[Column]) -> DataFrame:
    """Drop an edge (b, a) when (a, b) was kept earlier in ``order``.

    Walking the edges in order, the first occurrence of an unordered pair
    fixes its direction: every later edge in that direction is kept and every
    edge in the reverse direction is dropped.  A self-pair (a, a) is the
    reverse of itself, so only its first occurrence stays.  This closed form
    needs one window per unordered pair instead of a sequential scan.
    """
    lo = F.least(F.col(src), F.col(dst))
    hi = F.greatest(F.col(src), F.col(dst))
    w = Window.partitionBy(lo, hi).orderBy(*order)
    flagged = (edges
               .withColumn("_first_src", F.first(F.col(src)).over(w))
               .withColumn("_nth", F.row_number().over(w)))
    keep = F.when(F.col(src) == F.col(dst), F.col("_nth") == 1).otherwise(
        F.col(src) == F.col("_first_src"))
    return flagged.where(keep).drop("_first_src", "_nth")



def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst",
             node_col: str = "node") -> DataFrame:
    """Distinct ids appearing at either end of an edge."""
    return (edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(node_col))
            .where(F.col(node_col).isNotNull()).distinct())
