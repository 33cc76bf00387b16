"""What staging leaves out: every raw row has one outcome, and those not kept are set aside unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf, as_of_ts_literal
from tillroll.operators.staging import USER_COLUMNS, as_of_filter, user_version_order

KEPT = "kept"
#: Copies of one row that are written from one array.
COPIES = 10_000


def left_out_rows(name: str, raw: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The rows of the raw table ``name`` that staging leaves out, with ``table_name`` and ``outcome`` before their columns.

    Rows without a creation time or created after the as-of time go first.  Of
    equal rows all but one go, and of users those whose id has a preferred row.
    A row with very many copies is counted before it is shuffled, and its copies
    are written out in pieces.
    """
    columns = raw.columns
    parts = []
    current = raw
    if "created_at" in columns:
        created = F.col("created_at")
        parts.append(raw.where(created.isNull() | (created > as_of_ts_literal(cfg)))
                     .select(F.when(created.isNull(), "no creation time").otherwise("after as-of time").alias("outcome"), *columns))
        current = as_of_filter(raw, "created_at", cfg)

    each = current.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    piece = F.explode(F.sequence(F.lit(2).cast("long"), F.col("_copies"), F.lit(COPIES).cast("long")))
    copies = F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES - 1, F.col("_copies"))))
    parts.append(each.where(F.col("_copies") > 1).withColumn("_from", piece).withColumn("_copy", copies)
                 .select(F.lit("repeated row").alias("outcome"), *columns))

    if name == "users":
        rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(user_version_order())],
                        *USER_COLUMNS[1:], *[F.col(c).alias(f"_{c}") for c in columns if c not in USER_COLUMNS])
        ranked = each.select(*columns, rank.alias("_rank"))
        first = ranked.groupBy(F.col("id").alias("_id")).agg(F.min("_rank").alias("_first"))
        parts.append(ranked.join(first, F.col("id").eqNullSafe(F.col("_id"))).where(~F.col("_rank").eqNullSafe(F.col("_first")))
                     .select(F.lit("superseded version").alias("outcome"), *columns))

    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.select(F.lit(name).alias("table_name"), "outcome", *columns)
