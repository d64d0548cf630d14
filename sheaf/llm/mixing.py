"""Mixing of sources to target weights along a curriculum.

Every source has a weight that changes over the course of training.  Its
weight schedule, integrated, says how much of the source has been asked for at
each moment; inverted, it gives the moment at which a document's words are due.
Sorting by that moment yields the training order.

Only DataFrame functions are used.  Running totals inside a source are built
from fixed slices of a hash order, so a very large source is many small sorts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.staging import stored
from sheaf.tables import read_table

WORD = "[^ \\x09-\\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Relative weight at equally spaced moments of training, for each weight above: heavily
# weighted sources lead, lightly weighted ones catch up towards the end.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
SLICE_BITS = 12
LARGE = 1 << SLICE_BITS  # the slice of documents of over a hundredth of their source
PLANNED = ("size", "source_size", "target", "copies", "positions")


def _pick(values: tuple[float, ...], turn: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (turn % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = 3.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``turn``, ``target``.

    Sources in code-point order (null last) take the weights in turn and share
    as many words as there are.  A target stops at ``most`` times its source's
    size; what is over goes to the others by weight.  One row per source is
    ranked in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("turn", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = (ranked.withColumn("weight", _pick(weights, F.col("turn")))
              .withColumn("ceiling", most * F.col("source_size")))
    # In the order in which sources reach their ceilings, the level of the rest rises up to the
    # last one that does and falls after it.
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), "turn")
    before = F.coalesce(F.sum("ceiling").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    return (ranked.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "turn",
                    F.least("ceiling", F.col("level") * F.col("weight")).alias("target")))


def due_moment(share: Column, schedule: tuple[float, ...]) -> Column:
    """When, from 0 to 1, a source's schedule has asked for this share of its words."""
    steps = len(schedule) - 1
    areas = [(a + b) / 2 / steps for a, b in zip(schedule, schedule[1:])]
    before = [sum(areas[:i]) for i in range(steps + 1)]
    wanted = share * before[-1]

    def inside(step: int) -> Column:
        # Solves start * x + slope * x^2 / 2 = asked for x, in a form that holds for slope 0.
        start, slope = schedule[step], (schedule[step + 1] - schedule[step]) * steps
        asked = F.greatest(wanted - before[step], F.lit(0.0))
        root = F.sqrt(F.greatest(start * start + 2 * slope * asked, F.lit(0.0)))
        return step / steps + 2 * asked / (start + root)

    return F.least(F.lit(1.0), reduce(
        lambda later, step: F.when(wanted <= before[step + 1], inside(step)).otherwise(later),
        range(steps - 2, -1, -1), inside(steps - 1)))


def _fitting(sizes: Column, room: Column, small: Column) -> Column:
    """Which of at most a hundred sizes, largest first, fill ``room`` best: ``miss``, ``left``, ``picked``.

    Documents of ``small`` words in all can fill what is left.  For each size
    in turn, it goes first and then every other one that still fits; one more
    is taken if that ends nearer to the room.
    """
    places = F.sequence(F.lit(0), F.size(sizes) - 1)

    def take(state: Column, place: Column) -> Column:
        fits = (F.get(sizes, place) <= state["left"]) & ~F.array_contains(state["picked"], place)
        return F.when(fits, F.struct(
            (state["left"] - F.get(sizes, place)).alias("left"),
            F.array_append(state["picked"], place).alias("picked"))).otherwise(state)

    empty = F.struct(room.alias("left"), F.array().cast("array<int>").alias("picked"))

    def way(first: Column) -> Column:
        return F.aggregate(F.concat(F.array(first), places), empty, take)

    def rated(state: Column) -> Column:
        last = F.array_max(F.array_except(places, state["picked"]))
        over, under = F.get(sizes, last) - state["left"], F.greatest(state["left"] - small, F.lit(0.0))
        return F.when(over < under, F.struct(
            over.alias("miss"), F.lit(0.0).alias("left"),
            F.array_append(state["picked"], last).alias("picked"))).otherwise(
            F.struct(under.alias("miss"), state["left"].alias("left"), state["picked"].alias("picked")))

    return F.array_min(F.transform(F.transform(places, way), rated))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                schedules: tuple[tuple[float, ...], ...] = SCHEDULES, most: int = 3, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often, and when, the mix takes each document.

    Returns the columns of ``docs`` and, in place of any that have these names,
    ``size`` (words), ``source_size``, ``target`` (words to take from its
    source), ``copies`` and ``positions`` (a moment from 0 to 1 for each copy).
    Documents are taken whole.  All of a source are taken equally often but for
    some that are taken once more; no more than ``most`` times.  These are large
    documents that fit well into the rest of the target, and small ones chosen by a
    hash.

    Null and empty texts have size 0 and are never taken more than their source
    is.  Null sources are one source, the last.  Equal rows are interchangeable.
    """
    if any(s <= 0 for schedule in schedules for s in schedule):
        raise ValueError("schedules must be positive")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    # One column each, under names of their own, so that those not asked for are never shuffled.
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c.lower() not in PLANNED}
    rows = docs.select(*(F.col(c).alias(name) for c, name in own.items()),
                       F.col(source_col).alias("source"), size.alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"))
    sizes = stored(rows.select("source", "size", "key"), "document-sizes")
    targets = stored(source_targets(sizes, weights, most), "source-targets")

    slice_of = F.when(100 * F.col("size") > F.col("source_size"), LARGE).otherwise(
        F.shiftright("key", 64 - SLICE_BITS)).cast("int")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.col("target") - whole * F.col("source_size")

    def placed(frame: DataFrame) -> DataFrame:
        return (frame.join(targets.withColumnRenamed("source", "of"),
                           F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("slice", slice_of))

    # A source has fewer than a hundred large documents.
    large = (placed(sizes).where(F.col("slice") == LARGE).groupBy("turn", "source_size", rest.alias("rest"))
             .agg(F.reverse(F.array_sort(F.collect_list("size"))).alias("sizes"), F.sum("size").alias("held")))
    fitting = large.select("turn", _fitting(F.col("sizes"), F.col("rest"),
                                            (F.col("source_size") - F.col("held")).cast("double")).alias("fit"))
    earlier = Window.partitionBy("turn").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (placed(sizes).groupBy("turn", "slice").agg(F.sum("size").alias("words"))
              .withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(fitting, "turn", "left")
              .select("turn", "slice", "offset", F.col("fit.left").alias("left"),
                      F.when(F.col("slice") == LARGE, F.col("fit.picked")).alias("picked")))
    inside = (Window.partitionBy("turn", "slice")
              .orderBy(F.when(F.col("slice") == LARGE, -F.col("size")), "key", "size"))
    start = (F.col("offset") - F.col("size")
             + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    once_more = F.when(F.col("slice") == LARGE, F.array_contains("picked", F.col("place"))).otherwise(
        F.col("start") + F.col("size") / 2 < F.coalesce("left", rest))
    planned = (placed(rows).join(slices, ["turn", "slice"]).withColumn("start", start)
               .withColumn("place", F.row_number().over(inside) - 1)
               .withColumn("copies", (whole + F.when(once_more, 1).otherwise(0)).cast("int")))
    asked = F.greatest("target", F.lit(1.0))
    due = lambda copy, schedule: due_moment(F.least(F.lit(1.0), (
        copy * F.col("source_size") + F.col("start") + F.col("size") / 2) / asked), schedule)
    copies = F.slice(F.array(*map(F.lit, range(most + 1))), F.lit(1), F.col("copies"))
    moments = reduce(lambda other, i: F.when(
        F.col("turn") % len(schedules) == i,
        F.transform(copies, lambda c: due(c, schedules[i]))).otherwise(other),
        range(1, len(schedules)), F.transform(copies, lambda c: due(c, schedules[0])))
    return planned.withColumn("positions", moments).select(
        *(F.col(name).alias(c) for c, name in own.items()), *PLANNED)


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents in training order, each as often as it is taken; columns of ``docs``."""
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("whole"), *(
        F.col(options.get(f"{c}_col", d)).alias(c)
        for c, d in (("id", "doc_id"), ("text", "text"), ("source", "source")))),
        id_col="id", text_col="text", source_col="source",
        **{k: v for k, v in options.items() if not k.endswith("_col")})
    copies = mixed.select("whole", F.explode("positions").alias("position"))
    return copies.orderBy("position").select(*(F.col("whole")[c].alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes, by the moment it is first due."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        # Documents that are never taken have no position; their ids keep them apart.
        F.get("positions", F.lit(0)).alias("position")).orderBy("position", "doc_id")
