"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, maybe_in, packed, stage, table

#: Documents that one task orders at a time.
SLICE_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add the words each source should give: column ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources by
    code point, NULL last, take the weights in turn and divide ``share`` times
    all words by weight.  No source gives more than ``repeats`` times its words;
    what it cannot give goes to the others by weight.  That is one level of
    words per weight, found where the sources that reach their limit, in the
    order in which they do, leave enough for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
                .withColumn("most", F.col("source_size") * float(repeats))
                .withColumn("full_at", F.col("most") / F.col("weight")))
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (weighted.withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("most", F.col("weight") * F.coalesce("level", F.lit(math.inf))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """How often each document enters a mix of the sources: weighted fair queueing.

    Documents wait in their source's queue in a fixed shuffled order, up to
    ``repeats`` times round.  A document's virtual finish time is the words its
    queue has given with it, divided by the source's target; the mix takes
    documents by finish time until the total budget is spent, so every source
    arrives at its target at about the same time.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken`` (words the mix takes, repeats counted).  A NULL or
    empty text has size 0 and gives nothing; NULL is a source like any other;
    rows with equal ids are separate documents; an empty table gives no rows.

    Queues are summed in slices of the shuffled order, so a source of any size
    spreads over the cluster; only slice totals meet in one task.
    """
    sized = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size"), F.xxhash64("doc_id").alias("turn")), "mix-sizes")
    # At least two slices, so that the order is always that of unsigned numbers.
    bits = max(1, math.ceil(math.log2(max(1, sized.count()) / SLICE_ROWS)))
    sized = sized.withColumn("slice", F.shiftrightunsigned("turn", 64 - bits))

    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("in_source"), F.col("slice").alias("in_slice"),
                           F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("given_before"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, repeats)
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("in_source"))).drop("source")

    queue = Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "size")
    given = F.col("given_before") + F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0))
    queued = stage(sized.join(starts, F.col("source").eqNullSafe(F.col("in_source"))
                              & (F.col("slice") == F.col("in_slice")))
                   .select("doc_id", "source", "size", "source_size", "target", given.alias("given")), "mix-queue")

    finishes = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)),
                           lambda lap: (lap * F.col("source_size") + F.col("given")) / F.col("target"))
    queued = queued.withColumn("finishes", F.when(F.col("size") > 0, finishes))
    last = _last_finish(queued, share, 1 << bits)
    taken = F.coalesce(F.size(F.filter("finishes", lambda finish: finish <= last)), F.lit(0))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("size") > 0, F.col("size") * taken).otherwise(0).cast("long").alias("taken"))


def _last_finish(queued: DataFrame, share: float, slices: int) -> float:
    """The latest finish time at which the budget still holds all documents finished by then.

    Finish times are cut into ranges with about as many documents each; range
    totals show in which range the budget ends, and only that one is sorted.
    """
    turns = (queued.select("size", F.explode("finishes").alias("finish"))
             .withColumn("range", F.floor(F.col("finish") * slices)))
    budget = F.floor(F.sum("size") * share).alias("budget")
    budget = queued.agg(budget).first()["budget"] or 0
    up_to = F.sum("range_size").over(Window.orderBy("range"))
    crossed = (turns.groupBy("range").agg(F.sum("size").alias("range_size")).withColumn("up_to", up_to)
               .where(F.col("up_to") > budget).orderBy("range").first())
    if crossed is None:
        return math.inf
    before = crossed["up_to"] - crossed["range_size"]
    spent = F.sum("size").over(Window.orderBy("finish")) + before
    last = (turns.where(F.col("range") == crossed["range"]).withColumn("spent", spent)
            .where(F.col("spent") <= budget).agg(F.max("finish")).first()[0])
    # Nothing in the range fits: the mix ends just before the range begins.
    return last if last is not None else math.nextafter(crossed["range"] / slices, -math.inf)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with its columns unchanged.

    Rows that share an id enter equally often, as often as the luckiest of them.

    The mix takes the head of each source's queue, so where it ends in each lap
    tells of every document how often it enters, and texts stay where they lie.
    Only rows that may share an id are looked up one by one.
    """
    # As signed numbers, turns then have the order of the queue, which is that of unsigned ones.
    turn = F.struct(F.xxhash64("doc_id").bitwiseXOR(F.lit(-1 << 63)).alias("turn"), F.col("doc_id"))
    times = F.coalesce(F.try_divide("taken", "size"), F.lit(0)).cast("int").alias("times")
    mix = stage(mix_sources(docs, **options).select("doc_id", "source", times), "mix-times")
    laps = mix.agg(F.max("times")).first()[0] or 0
    ends = mix.groupBy(F.col("source").alias("in_source")).agg(
        F.array(*[F.max(F.when(F.col("times") >= lap, turn)) for lap in range(1, laps + 1)]).alias("ends"))
    shared = stage(mix.groupBy(F.col("doc_id").alias("shared_id")).agg(F.max("times").alias("shared_times"), F.count(F.lit(1)).alias("rows"))
                   .where("rows > 1").drop("rows"), "mix-shared-ids")

    asked = maybe_in(packed(docs), "doc_id", shared.withColumnRenamed("shared_id", "doc_id"))
    entered = F.when(F.col("row.text").rlike(WORD), F.size(F.filter("ends", lambda end: turn <= end)))
    timed = (asked.join(F.broadcast(ends), F.col("row.source").eqNullSafe(F.col("in_source")))
             .select("row", "doc_id", "maybe", F.coalesce(entered, F.lit(0)).alias("times")))
    looked_up = (timed.where("maybe").join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left")
                 .select("row", F.coalesce("shared_times", "times").alias("times")))
    return (timed.where("not maybe").select("row", "times").unionByName(looked_up)
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 in turn, 150 % of all words, no document more than twice."""
    return mix_sources(table(spark, folder, "documents")).drop("source")
