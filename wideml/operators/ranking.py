"""Exact positions and running totals over tables of any size.

A window ordered over a whole group sorts that group in one task. Here all rows
are dealt to range partitions in one global order instead, so that a large
group, even one of equal values, spreads over many tasks. Each partition counts
its own rows; what the partitions before it hold is added afterwards, from a
table with one row for each partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideml.session import written


def with_running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, for each of ``totals``, its sum over all earlier rows of the row's group ``by``.

    ``order`` sorts the rows of a group; rows that it leaves equal come in any
    order, so end it with a key where that matters. The first row's total is 0.
    Nulls in ``by`` form a group of their own.
    """
    by = list(by)
    ranged = df.withColumns({f"_v_{name}": value for name, value in totals.items()}).repartitionByRange(*by, *order)
    # Written, because another run might draw the partitions' borders elsewhere.
    ranged = written(ranged.sortWithinPartitions(*by, *order).withColumns(
        {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ranged")
    groups = {f"_g{k}": F.struct(F.col(c)) for k, c in enumerate(by)}  # structs, so that nulls join too
    ranged = ranged.withColumns(groups)
    within = Window.partitionBy("_part", *groups).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", *groups).agg(*(F.sum(f"_v_{name}").alias(f"_s_{name}") for name in totals))
    parts = parts.select("_part", *groups, *(F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_b_{name}") for name in totals))
    own = {f"_w_{name}": F.coalesce(F.sum(f"_v_{name}").over(within), F.lit(0)) for name in totals}
    joined = ranged.withColumns(own).join(parts, ["_part", *groups])
    return joined.select(*df.columns, *((F.col(f"_w_{name}") + F.col(f"_b_{name}")).alias(name) for name in totals))


def with_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group ``by`` from 1 in the given order."""
    return with_running_totals(df, by, order, {name: F.lit(1)}).withColumn(name, F.col(name) + 1)


def gains(df: DataFrame, by: Sequence[str], risk: str, actual: str, key: str, parts: int = 10, part: str = "decile") -> DataFrame:
    """Cut each group, highest risks first, into ``parts`` equal parts and show what each of them catches.

    The row at position ``i`` of ``n`` belongs to part ``ceil(parts * i / n)``;
    equal risks go by ``key``. One row for each group and part that has rows:
    ``rows``, ``positives`` (where ``actual`` is 1), ``mean_risk``, and
    ``captured_share``: the positives up to this part over all of the group's,
    null without any.
    """
    by = list(by)
    placed = with_positions(df.select(*by, risk, actual, key), by, [F.desc(risk), F.asc(key)], "_at")
    sizes = placed.groupBy(*by).agg(F.count("*").alias("_n"))
    number = F.ceil(parts * F.col("_at") / F.col("_n")).cast("int")
    cut = placed.join(sizes, by).groupBy(*by, number.alias(part)).agg(
        F.count("*").alias("rows"), F.count(F.when(F.col(actual) == 1, 1)).alias("positives"), F.avg(risk).alias("mean_risk"))
    group = Window.partitionBy(*by)
    so_far = F.sum("positives").over(group.orderBy(part).rowsBetween(Window.unboundedPreceding, 0))
    return cut.withColumn("captured_share", F.try_divide(so_far, F.sum("positives").over(group)))
