"""Exact quantiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import new_run_dir


def exact_quantiles(values: DataFrame, group: str, value: str, times: str,
                    shares: Mapping[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` for every ``group``, one column for each name in ``shares``.

    A value counts ``times`` times.  Quantile q of n sorted values lies at place
    ``1 + q * (n - 1)``, interpolated between neighbours.  Rows whose value is
    null count for nothing, and a group without others is left out.

    Different values are range-partitioned by group and value, so a large group
    lies in several partitions.  The counts of earlier partitions say which
    places a partition holds; no task sorts more than its own range.
    """
    spark = values.sparkSession
    path = f"{new_run_dir(spark, 'quantiles')}/values"
    (values.where(F.col(value).isNotNull())
     .groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.sum(times).alias("n"))
     .repartitionByRange("g", "v").withColumn("part", F.spark_partition_id())
     .write.parquet(path))
    ranged = spark.read.schema("g string, v double, n long, part int").parquet(path)

    parts = ranged.groupBy("g", "part").agg(F.sum("n").alias("held"))
    of_group = Window.partitionBy("g")
    earlier = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("g", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
                         F.sum("held").over(of_group).alias("total"))
    upto = Window.partitionBy("g", "part").orderBy("v")
    placed = ranged.withColumn("upto", F.sum("n").over(upto)).join(parts, ["g", "part"]).select(
        "g", "v", "total", (F.col("before") + F.col("upto") - F.col("n")).alias("first"),
        (F.col("before") + F.col("upto")).alias("end"))

    def value_at(place):
        return F.max(F.when((F.col("first") <= place) & (place < F.col("end")), F.col("v")))

    places = {name: share * (F.col("total") - 1) for name, share in shares.items()}
    found = placed.groupBy("g", "total").agg(
        *(value_at(F.floor(place)).alias(f"{name}_low") for name, place in places.items()),
        *(value_at(F.ceil(place)).alias(f"{name}_high") for name, place in places.items()))
    return found.select(F.col("g").alias(group), *(
        (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low"))
         * (place - F.floor(place))).alias(name) for name, place in places.items()))
