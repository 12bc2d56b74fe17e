"""Logged conversations, collapsed to their longest snapshots and rendered as training text.

A service that logs a conversation after every answer stores each conversation many times, each
time a little longer. Rolling hashes of the turns so far tell which logged conversation another
one continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrylake.llm.storage import stored

#: Rendering of a turn, by its role and text.
TURN = "<|im_start|>%s\n%s<|im_end|>\n"
#: Text that would read as a marker of the template, and what it becomes.
MARKER, HARMLESS = "<|im_", "<| im_"


def _turns(log: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row a turn: its place and two rolling hashes of the conversation up to it.

    ``conversation`` becomes a pair of the id and, for rows without one, a hash that keeps them apart.
    """
    alone = F.when(F.col(conversation).isNull(), F.shiftrightunsigned(F.xxhash64(turn, role, text), 1))
    said = log.select(F.struct(F.coalesce(alone, F.lit(-1)).alias("alone"), F.col(conversation).alias("id"))
                      .alias("conversation"), F.col(turn).alias("turn"),
                      F.coalesce(F.col(role), F.lit("unknown")).alias("role"),
                      F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    hashed = said.select("conversation", "turn", "role", "text", F.xxhash64("role", "text").alias("h"),
                         F.xxhash64(F.lit(1), "role", "text").alias("g"))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_last(), "h", "g")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("place", F.row_number().over(order))
    # an exclusive-or of hashes that hold each turn's place: turns in another order differ
    rolled = [F.bit_xor(F.xxhash64("place", c)).over(so_far).alias(n) for c, n in (("h", "p"), ("g", "q"))]
    return placed.select("conversation", "place", "role", "text", *rolled)


def longest_conversations(log: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                          role: str = "role", text: str = "text") -> DataFrame:
    """Rendered text of every conversation that no other logged one continues.

    Returns (conversation, n_turns, n_copies, text) under the name given for the conversation.
    Turns are taken by number, unnumbered ones last, and equal numbers in a fixed order. Exact
    repeats of a row count once. Of conversations with the same turns that with the smallest id
    stays, and ``n_copies`` says how many there were. A null role is ``unknown``, a null text is
    empty, and each row with a null conversation is a conversation of its own. Markers of the
    template inside roles and texts are made harmless. An empty table gives an empty table.
    """
    turns = stored(_turns(log, conversation, turn, role, text), "turns")
    ends = turns.groupBy("conversation").agg(F.max(F.struct("place", "p", "q")).alias("end")) \
        .select("conversation", "end.*")
    whole = ends.groupBy("place", "p", "q").agg(F.min("conversation").alias("conversation"),
                                               F.count("*").alias("n_copies"))
    # hashes up to every turn but the last: what a shorter snapshot of the conversation ends in
    last = ends.select(F.col("conversation").alias("ended"), F.col("place").alias("last"))
    earlier = (turns.select("conversation", "place", "p", "q")
               .join(last, F.col("conversation").eqNullSafe(F.col("ended")))
               .where("place < last").select("place", "p", "q").distinct())
    kept = whole.join(earlier, ["place", "p", "q"], "left_anti") \
        .select(F.col("conversation").alias("kept"), "n_copies")
    plain = [F.replace(c, F.lit(MARKER), F.lit(HARMLESS)) for c in ("role", "text")]
    said = turns.join(kept, F.col("conversation").eqNullSafe(F.col("kept"))).select(
        "conversation", "n_copies", "place", F.format_string(TURN, *plain).alias("said"))
    return said.groupBy("conversation").agg(
        F.count("*").alias("n_turns"), F.first("n_copies").alias("n_copies"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "said"))),
                                 lambda x: x["said"]), "").alias("text")) \
        .select(F.col("conversation.id").alias(conversation), "n_turns", "n_copies", "text")
