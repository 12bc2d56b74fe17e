"""Mixing the sources of a corpus to target weights by a low-discrepancy schedule.

Golden-ratio points, mapped through the cumulative shares of the sources, give each slot of the
mix a source, so that every stretch of the mix keeps the shares. The slots of a source are
ranked and joined with the source's documents, shuffled and cut into blocks of equal tokens.
Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarrylake.llm.storage import boxed, stored, unboxed

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 16
GOLDEN = 0.6180339887498949
#: A source's documents are put in order in so many parts at least, and more where these would hold too many rows.
PARTS, ROWS = 4096, 50_000


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Text that sorts as the source does, a null source last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(totals: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Tokens that the mix takes from each source; ``totals`` has a row (key, total) a source.

    Sources, in order, take ``weights`` in turn and share the sum of all totals. A target stops
    at ``most`` times its source's total, and the others share what is over by weight.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights) + 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)) \
        .withColumn("cap", F.col("total") * float(most))
    # sources reach their cap in the order of cap by weight; the level of the others is the
    # largest that any number of capped sources leaves
    before = Window.orderBy(F.col("cap") / F.col("weight"), "key").rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.sum("total").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
            .select("key", "total", "target"))


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The slots of each source: (key, rank from 0, slot). There are ``slots`` in all, and one
    more for a source too small to get any."""
    spark = targets.sparkSession
    order = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.where("target > 0").select(
        (F.coalesce(F.sum("target").over(order), F.lit(0.0))
         / F.sum("target").over(Window.partitionBy())).alias("point"), "key",
        F.lit(None).cast("long").alias("slot"))
    points = spark.range(slots).select(((F.col("id") + 0.5) * GOLDEN % 1).alias("point"),
                                       F.lit(None).cast("string").alias("key"), F.col("id").alias("slot"))
    along = Window.orderBy("point", F.col("slot").asc_nulls_first())
    placed = starts.unionByName(points).select(
        "point", "slot", F.last("key", ignorenulls=True).over(along).alias("key"))
    own = Window.partitionBy("key")
    return (placed.withColumn("own", F.count("slot").over(own))
            .where("slot is not null or own = 0")
            .withColumn("slot", F.coalesce("slot", (F.col("point") * slots).cast("long")))
            .select("key", "slot", (F.row_number().over(own.orderBy("slot")) - 1).alias("rank")))


def mix_sources(docs: DataFrame, source_col: str = "source", size_col: str = "size",
                id_col: str = "doc_id", weights: Sequence[float] = (5, 2, 1), most: int = 3,
                slots: int = SLOTS, seed: int = 0) -> DataFrame:
    """The pieces of documents that a mix of ``weights`` takes, each with its slot of the mix.

    A source's documents, in an order drawn from ``seed``, form a line that the mix reads from
    its start, again from the start when it ends, up to the source's target, so nothing is
    taken more than ``most`` times. One row comes back for each time that a document is read,
    with its columns and ``slot``, ``n_taken`` (tokens from the document's start or, where a
    reading ends, as far as it came), ``source_size`` and ``target``. A document that isn't read
    or has no tokens comes once, with a null slot and ``n_taken`` 0. A null size counts as 0, a
    null source is a source, repeated rows are documents of their own, and an empty table gives
    an empty table. Results depend on ids, sizes and ``seed`` alone.
    """
    mixed = F.xxhash64(F.lit(seed), F.col(id_col), F.col(size_col))
    within_source = max(PARTS, docs.count() // ROWS)
    rows = boxed(docs, key=_source_key(F.col(source_col)), at=mixed,
                 part=F.pmod(F.shiftrightunsigned(mixed, 24), F.lit(within_source)),
                 size=F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0)))
    parts = stored(rows.groupBy("key", "part").agg(F.sum("size").alias("held")), "parts")
    targets = stored(source_targets(parts.groupBy("key").agg(F.sum("held").alias("total")),
                                    weights, most), "targets")
    schedule = stored(slot_schedule(targets, slots), "schedule")
    # a row for each slot, however large the corpus; only very many tiny sources add to them
    near = F.broadcast(schedule) if schedule.count() <= 2 * slots else schedule
    lines = targets.join(schedule.groupBy("key").agg(F.count("*").alias("blocks")), "key", "left")
    offsets = parts.join(lines, "key").withColumn(
        "offset", F.sum("held").over(Window.partitionBy("key").orderBy("part")) - F.col("held"))
    within = Window.partitionBy("key", "part").orderBy("at", "size")
    placed = (rows.withColumn("start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
                              - F.col("size"))
              .join(offsets.drop("held"), ["key", "part"])
              .withColumn("start", F.col("start") + F.col("offset"))
              .withColumn("goal", F.round("target").cast("long")))
    readings = F.expr(f"""filter(transform(sequence(0, {int(most) - 1}), n -> struct(
        start + n * total as begin, least(size, goal - start - n * total) as taken)), r -> r.taken > 0)""")
    pieces = placed.withColumn("reading", F.explode_outer(readings)).withColumn(
        "rank", F.least(F.floor(F.col("reading.begin") * F.col("blocks") / F.col("goal")),
                        F.col("blocks") - 1))
    return unboxed(pieces.join(near, ["key", "rank"], "left"), **{
        "slot": F.col("slot"), "n_taken": F.coalesce("reading.taken", F.lit(0)).cast("long"),
        "source_size": F.col("total"), "target": F.col("target")})


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to and with its word number ``count``, blanks between words as they are."""
    words = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    lead = text.rlike(r"^[\x20\x09-\x0D]").cast("int")
    return F.array_join(F.slice(words, F.lit(1), (count + lead).cast("int")), "")
