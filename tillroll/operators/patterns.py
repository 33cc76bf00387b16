"""Ordered computations that stay distributed when one key is huge.

A ranking window runs in one task per partition key: a ranking of all buyers in
a single task, the order numbers of a customer who owns a third of the rows in
another.  The helpers here cut the order into slices by value, such as one
month or one amount, rank inside each slice, and add what lies in earlier
slices.  Only slice totals meet in one task, and their number depends on the
range of the values, not on the number of rows.  Everything is a lazy
aggregate, window or join.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of an amount are 1/1024 of a value wide, so a slice of cent amounts
# below $10,000 holds at most 1,000 distinct values.
LOG_RANGES_PER_E = 1024.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_range(v: Column) -> Column:
    """A range number that never decreases as ``v`` grows: about 1,024 ranges per
    factor e on each side of zero, and zero alone in range 0."""
    x = v.cast("double")
    offset = F.lit(800_000)
    up = F.floor(F.log(F.abs(x)) * F.lit(LOG_RANGES_PER_E)) + offset + 1
    down = -(F.floor(F.log(F.abs(x)) * F.lit(LOG_RANGES_PER_E)) + offset + 1)
    return F.when(x > 0, up).when(x < 0, down).otherwise(F.when(x == 0, F.lit(0))).cast("bigint")


def rank_within(df: DataFrame, group_by: list[str], order_by: list[Column | str], name: str,
                slice_by: Column) -> DataFrame:
    """Add ``name``: 1, 2, ... per group in the order ``order_by``.

    ``slice_by`` must never decrease along that order; one task ranks the rows
    of one group and slice.  Rows must be unique on (group, order).  NULL group
    values form one group.
    """
    sliced = df.withColumn("_grp", F.struct(*[F.col(c) for c in group_by], F.lit(0).alias("_all"))).withColumn("_slice", slice_by)
    earlier = Window.partitionBy("_grp").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy("_grp", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
              .select(F.col("_grp").alias("_g"), F.col("_slice").alias("_s"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    local = F.row_number().over(Window.partitionBy("_grp", "_slice").orderBy(*[_as_col(c) for c in order_by]))
    return (sliced.withColumn("_local", local)
            .join(before, (F.col("_grp") == F.col("_g")) & F.col("_slice").eqNullSafe(F.col("_s")))
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
            .drop("_grp", "_slice", "_local", "_g", "_s", "_before"))


def ntile(df: DataFrame, order_by: list[Column | str], tiles: int, name: str, slice_by: Column) -> DataFrame:
    """Add ``name``: the tile 1..tiles of each row in the order ``order_by``.

    Same result as SQL ``NTILE``: with n rows, q = n div tiles and r = n mod tiles,
    the first r tiles hold q + 1 rows and the rest q.
    """
    ranked = (rank_within(df, [], order_by, "_pos", slice_by)
              .crossJoin(F.broadcast(df.agg(F.count(F.lit(1)).alias("_n")))))
    q, r, pos = F.floor(F.col("_n") / tiles), F.col("_n") % tiles, F.col("_pos")
    big = r * (q + 1)
    tile = F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(r + F.floor((pos - big - 1) / q) + 1)
    return ranked.withColumn(name, tile.cast("bigint")).drop("_pos", "_n")


def _ceil_fraction(n: Column, q: Fraction) -> Column:
    """ceil(q * n) in exact integer arithmetic."""
    return F.floor((n * q.numerator + (q.denominator - 1)) / q.denominator).cast("bigint")


def quantile_disc(df: DataFrame, group_by: list[str], value: str, q: float | Fraction,
                  name: str = "quantile", count_name: str | None = None) -> DataFrame:
    """Exact discrete quantile per group, as ``quantiles_disc`` with one share."""
    return quantiles_disc(df, group_by, value, {name: q}, count_name)


def quantiles_disc(df: DataFrame, group_by: list[str], value: str, shares: dict[str, float | Fraction],
                   count_name: str | None = None) -> DataFrame:
    """Exact discrete quantiles per group: for each name and share q, the smallest
    value v with at least a share q of the group's non-NULL values <= v.

    Returns one row per group that has a non-NULL value: the group columns, the
    quantiles and, if ``count_name`` is given, the number of non-NULL values.

    Equal values are counted first, in one pass for all quantiles.  The counts
    per value slice tell which slice holds the wanted rank, and only the distinct
    values of that slice are put in order.
    """
    g = "_grp"
    gkey = F.struct(*[F.col(c) for c in group_by], F.lit(0).alias("_all"))
    upto = Window.unboundedPreceding, Window.currentRow
    counted = (df.where(F.col(value).isNotNull()).groupBy(gkey.alias(g), F.col(value).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")).withColumn("_slice", log_range(F.col("_v"))))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), _ceil_fraction(F.col("_n"), Fraction(q).limit_denominator(1_000_000)).alias("rank"))
        for name, q in shares.items()]))
    per_group = Window.partitionBy(g)
    chosen = (counted.groupBy(g, "_slice").agg(F.sum("_c").alias("_sc"))
              .withColumn("_n", F.sum("_sc").over(per_group))
              .withColumn("_through", F.sum("_sc").over(per_group.orderBy("_slice").rowsBetween(*upto)))
              .withColumn("_want", wanted)
              .where((F.col("_through") - F.col("_sc") < F.col("_want.rank")) & (F.col("_through") >= F.col("_want.rank")))
              .select(g, "_slice", "_n", "_want", (F.col("_through") - F.col("_sc")).alias("_before")))
    in_slice = Window.partitionBy(g, "_want.name").orderBy("_v").rowsBetween(*upto)
    reached = F.col("_before") + F.sum("_c").over(in_slice)
    picked = (counted.join(chosen, [g, "_slice"]).withColumn("_reached", reached)
              .where(F.col("_reached") >= F.col("_want.rank"))
              .groupBy(g).agg(F.max("_n").alias("_n"),
                              *[F.min(F.when(F.col("_want.name") == name, F.col("_v"))).alias(name) for name in shares]))
    cols = [F.col(f"{g}.{c}").alias(c) for c in group_by] + [F.col(name) for name in shares]
    if count_name:
        cols.append(F.col("_n").cast("bigint").alias(count_name))
    return picked.select(*cols)
