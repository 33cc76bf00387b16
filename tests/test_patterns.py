"""The distributed ordering helpers against Spark's single-task built-ins.

Inputs are made up: a hot group holding most rows, NULL groups and values,
and many ties.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.patterns import log_range, ntile, quantile_disc, quantiles_disc, rank_within
from tillroll.operators.sessions import number_sessions


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([1, 1, 1, 1, 2, 3, None]), rnd.randint(0, 40),
             None if i % 11 == 0 else rnd.randint(-500, 5000) / 7.0) for i in range(2500)]
    return spark.createDataFrame(rows, "id long, g long, k long, v double")


def test_ntile_matches_builtin(sample):
    got = ntile(sample, [F.col("v"), F.col("id")], 5, "t", log_range(F.col("v")))
    want = sample.withColumn("t", F.ntile(5).over(Window.orderBy("v", "id")))
    assert got.select("id", "t").exceptAll(want.select("id", "t")).count() == 0


def test_rank_within_hot_and_null_groups(sample):
    got = rank_within(sample, ["g"], ["k", "id"], "r", F.floor(F.col("k") / 7))
    want = sample.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")))
    assert got.select("id", "r").exceptAll(want.select("id", "r")).count() == 0
    assert got.count() == sample.count() and got.columns == [*sample.columns, "r"]


@pytest.mark.parametrize("q", [0.5, 0.9, 0.01, 1.0])
def test_quantile_disc(sample, q):
    got = quantiles_disc(sample, ["g"], "v", {"qv": q, "median": 0.5}, "n")
    want = (sample.where("v is not null").groupBy("g")
            .agg(F.expr(f"percentile_disc({q}) within group (order by v)").alias("qv"),
                 F.expr("percentile_disc(0.5) within group (order by v)").alias("median"), F.count("v").alias("n")))

    def key(r):
        return (r["g"] is None, r["g"] or 0)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_quantile_uses_exact_rank(spark):
    # 30 values: the 90th percentile is the 27th smallest; 0.9 * 30 is not exact in binary.
    df = spark.range(1, 31).select(F.col("id").cast("double").alias("v"))
    assert quantile_disc(df, [], "v", 0.9, "qv").first()["qv"] == 27.0


def test_session_numbers_across_days(spark):
    import datetime as dt
    base = dt.datetime(2026, 1, 1)
    rnd = random.Random(3)
    rows, t = [], {1: base, 2: base, 3: base}
    for i in range(600):
        user = rnd.choice([1, 1, 1, 2, 3])
        t[user] = t[user] + dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 120]))
        rows.append((i, user, t[user]))
    df = spark.createDataFrame(rows, "id long, user_id long, created_at timestamp_ntz")
    got = number_sessions(df, 30)
    w = Window.partitionBy("user_id").orderBy("created_at", "id")
    gap = F.timestamp_diff("MINUTE", F.lag("created_at").over(w), F.col("created_at"))
    start = F.when(gap.isNull() | (gap > 30), 1).otherwise(0)
    want = df.withColumn("_s", start).withColumn("session_number", F.sum("_s").over(w).cast("bigint")).drop("_s")
    assert got.select("id", "session_number").exceptAll(want.select("id", "session_number")).count() == 0
