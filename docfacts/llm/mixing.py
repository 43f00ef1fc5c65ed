"""Mixing sources to target weights by a Pfair schedule.

Each source is cut into blocks of equal size. A source with weight w may place
its block i (from 1) no earlier than slot floor((i - 1) / w) and must place it
before slot ceil(i / w). Serving the block with the earliest deadline among those
released meets every deadline, so at any point of the output each source lies
less than one block from its share, as long as every source lasts; a source that
has ended leaves its slots to the others. Weights are whole shares of a period,
so the schedule repeats, and a document's slot follows from where it starts
within its source. That place is summed over narrow hash ranges, so no step
orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.llm.common import table

SHARES = 1000  # a target weight counts in steps of 1 / SHARES
BLOCK_BYTES = 1 << 16
_RANGE_BITS = 12

# The stream served in each slot of one period, as its index in `shares`. The fold keeps how many blocks each stream
# has placed; of the released blocks it serves the one with the earliest deadline.
EARLIEST_DEADLINE_FIRST = """
aggregate(
  sequence(0, period - 1),
  named_struct('placed', transform(shares, s -> 0), 'served', cast(array() as array<int>)),
  (state, slot) -> transform(
    array(array_min(transform(
      filter(sequence(0, size(shares) - 1), i -> state.placed[i] < shares[i]
             and state.placed[i] * period div shares[i] <= slot),
      i -> named_struct('deadline', ceil((state.placed[i] + 1) * period / shares[i]), 'stream', i)))),
    next -> named_struct(
      'placed', transform(state.placed, (n, i) -> n + if(i = next.stream, 1, 0)),
      'served', concat(state.served, array(next.stream))))[0],
  state -> state.served)
"""


def pfair_streams(weights: DataFrame) -> DataFrame:
    """``source``, ``stream``, ``share``, ``period`` and ``slots`` (the stream's slots in a period).

    ``weights`` has one row for each ``source`` and its ``weight``, on any scale.
    Sources that would get less than one slot of a period share one stream, so
    the schedule stays small however many sources there are.
    """
    total = weights.agg(F.sum("weight").alias("_total"))
    shares = F.col("weight") / F.col("_total") * SHARES
    named = weights.crossJoin(F.broadcast(total)).select("source", shares.alias("share")).withColumn(
        "stream", F.when(F.col("share") < 1, "small sources").otherwise(
            F.coalesce(F.concat(F.lit("source "), "source"), F.lit("no source"))))
    streams = named.groupBy("stream").agg(F.greatest(F.lit(1), F.round(F.sum("share"))).cast("int").alias("share"))
    served = (streams.agg(F.sort_array(F.collect_list(F.struct("stream", "share"))).alias("streams"),
                          F.sum("share").cast("int").alias("period"))
              .withColumn("shares", F.col("streams.share"))
              .withColumn("served", F.expr(EARLIEST_DEADLINE_FIRST)))
    slots = served.select("period", "served", F.posexplode("streams").alias("i", "one")).select(
        "one.stream", "one.share", "period",
        F.expr("filter(sequence(0, period - 1), slot -> served[slot] = i)").alias("slots"))
    return named.select("source", "stream").join(slots, "stream")


def mixed_order(docs: DataFrame, smoothing: float = 0.7, weights: DataFrame | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``source``, ``slot`` and ``start``, the mixture's order.

    Sorting by ``slot``, then ``start`` gives the mixture. ``weights`` (``source``,
    ``weight``) sets the targets; sources missing there count as weight 0 and
    share the smallest stream. Without it a source's weight is its bytes to the
    power ``smoothing``, which lifts small sources. A block is ``block_bytes`` of
    text; a document longer than that uses up its source's next blocks. Every
    document is placed once, rows that repeat too; a null source is a source, and
    a null text counts as one byte.
    """
    placed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("source"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("_bytes"),
        F.xxhash64("doc_id", "text").alias("_order"))
    placed = placed.withColumn("_range", F.shiftright("_order", 64 - _RANGE_BITS))
    ranges = placed.groupBy("source", "_range").agg(F.sum("_bytes").alias("_bytes"))
    sizes = ranges.groupBy("source").agg(F.sum("_bytes").alias("_bytes"))
    if weights is None:
        targets = sizes.select("source", F.pow("_bytes", F.lit(smoothing)).alias("weight"))
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        targets = sizes.join(given, sizes["source"].eqNullSafe(given["_source"]), "left").select(
            "source", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    streams = pfair_streams(targets)

    def before(*order: str | Column) -> Column:
        window = Window.partitionBy("stream", *order[:-1]).orderBy(order[-1]).rowsBetween(
            Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_bytes").over(window), F.lit(0))

    def in_stream(df: DataFrame) -> DataFrame:
        named = streams.select(F.col("source").alias("_source"), "stream")
        return df.join(named, df["source"].eqNullSafe(named["_source"])).drop("_source")

    range_starts = in_stream(ranges).groupBy("stream", "_range").agg(F.sum("_bytes").alias("_bytes")).select(
        "stream", "_range", before("_range").alias("_range_start"))
    starts = in_stream(placed).withColumn("_within", before("_range", F.struct("_order", "doc_id"))).join(
        range_starts, ["stream", "_range"]).withColumn("start", F.col("_range_start") + F.col("_within"))
    plan = streams.select("stream", "share", "period", "slots").dropDuplicates(["stream"])
    block = F.floor(F.col("start") / block_bytes)
    return starts.join(plan, "stream").select(
        "doc_id", "text_key", "source",
        (F.floor(block / F.col("share")) * F.col("period")
         + F.get("slots", (block % F.col("share")).cast("int"))).alias("slot"), "start")


def mix_documents(docs: DataFrame, smoothing: float = 0.7) -> DataFrame:
    """``docs`` in the order of the mixture, in consecutive partitions."""
    order = mixed_order(docs, smoothing).dropDuplicates(["doc_id", "text_key"]).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("slot").alias("_slot"),
        F.col("start").alias("_start"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    joined = keyed.join(order, keyed["doc_id"].eqNullSafe(order["_id"]) & (keyed["_text_key"] == order["_key"]))
    return joined.repartitionByRange("_slot", "_start").sortWithinPartitions("_slot", "_start").select(
        *[keyed[c] for c in docs.columns])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the mixture of sources, small sources lifted by the power 0.7."""
    return mixed_order(table(spark, folder, "documents")).select("doc_id", "source", "slot", "start")
