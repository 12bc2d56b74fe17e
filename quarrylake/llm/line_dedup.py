"""Lines that repeat across documents, kept only in the first document that holds them.

Keys of lines are hashed and dealt out by range with a secondary sort by document and position,
so that one pass over each range streams past the first occurrence of every key. The result is
a compressed bitmap of dropped lines per document; texts are not shuffled until it is applied.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarrylake.llm.storage import boxed, stored, unboxed

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: So many of the most frequent line keys are settled apart from the ranges.
FREQUENT_KEYS = 1000


def text_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _first_holders(lines: DataFrame) -> DataFrame:
    """``lines`` with the smallest document that holds the same key, as ``first``."""
    # a key in a large share of all documents would fill one range: the few such keys are found
    # by a frequent-items sketch, and their first documents come from a partial aggregation
    top = lines.agg(F.expr(f"approx_top_k(h, {FREQUENT_KEYS}, {100 * FREQUENT_KEYS})").alias("t"))
    frequent = F.broadcast(top.select(F.explode("t.item").alias("h")))
    often = lines.join(frequent, "h", "left_semi")
    firsts = often.groupBy("h", "g").agg(F.min("doc").alias("first"))
    ranges = lines.join(frequent, "h", "left_anti").repartitionByRange("h", "g")
    stream = Window.partitionBy("h", "g").orderBy("doc", "version", "position")
    return (ranges.withColumn("first", F.first("doc").over(stream))
            .unionByName(often.join(F.broadcast(firsts), ["h", "g"])))


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = 10) -> DataFrame:
    """Bitmap of lines to drop for every document that loses any.

    Returns (doc, version, words): ``version`` is a hash of the text, and ``words`` maps
    position / 64 to 64 bits, of which bit position % 64 is set for a dropped line. Stretches
    of 64 kept lines take no room.
    """
    text = F.col(text_col)
    lines = (docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"),
                         F.posexplode(text_lines(text)).alias("position", "line"))
             .where(F.col("doc").isNotNull() & (F.length("line") >= min_chars))
             .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g"),
                     "doc", "version", "position"))
    lost = _first_holders(stored(lines, "lines")).where("doc > first")
    bit = F.expr("shiftleft(1L, position % 64)")
    return (lost.repartition("doc", "version")
            .groupBy("doc", "version", F.expr("position div 64").cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc", "version")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10) -> DataFrame:
    """Documents without the lines that an earlier document holds.

    Lines are compared without blanks at their ends and without the case of A to Z. A line of
    ``min_chars`` code points or more that at least two documents hold stays only in the one
    with the smallest id, with all its repeats there. All rows and columns come back, with the
    new text and the counts ``n_lines`` (before) and ``n_dropped``. A null text that loses
    nothing stays null. Rows with a null id are kept whole and don't count as holders; repeated
    rows of one id count as one document. An empty table gives an empty table.
    """
    bitmaps = dropped_lines(docs, id_col, text_col, min_chars)
    rows = boxed(docs, doc=F.col(id_col), version=F.xxhash64(text_col), text=F.col(text_col))
    rows = rows.join(bitmaps, ["doc", "version"], "left").withColumn("lines", text_lines(F.col("text")))
    kept = F.expr("""filter(lines, (line, i) ->
        (coalesce(words[cast(i div 64 as int)], 0L) & shiftleft(1L, i % 64)) = 0)""")
    rows = rows.withColumn("kept", F.when(F.col("words").isNotNull(), kept))
    return unboxed(rows, **{
        text_col: F.when(F.col("words").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.when(F.col("words").isNull(), F.lit(0))
                      .otherwise(F.size("lines") - F.size("kept")).cast("long")})
