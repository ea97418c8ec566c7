"""Chat threads from messages that quote each other.

Quoted lines start with one ``>`` per level. Neighbouring lines of one level form a passage;
its hash, and those of its lines, are looked up among the original lines and texts of the
same conversation. The message that said a passage first is the one replied to.

All steps are DataFrame expressions. The lookup table has one row per conversation and
hash (the earliest message), so a phrase that everybody repeats joins to one row. Thread roots
are found by doubling: the number of joins grows with the logarithm of the longest
chain of replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import stored
from txflow.session import shared_dir

QUOTE = r"^(?:[ \t]*>)+[ \t]?"


def passage_hash(text: F.Column) -> F.Column:
    """Hash of a passage without case, line breaks and repeated spaces; NULL when blank."""
    bare = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(bare != "", F.xxhash64(bare))


def split_quotes(messages: DataFrame) -> DataFrame:
    """Add ``own`` (the text without quoted lines) and ``passages`` (level and lines of each
    quoted passage)."""
    level = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, QUOTE, 0), "[^>]", ""))
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, QUOTE, "").alias("line")))
    rows = messages.withColumn("lines", lines)
    starts = F.filter(
        F.transform("lines", lambda x, i: F.when((i == 0) | (x["level"] != F.element_at("lines", F.greatest(i, F.lit(1)))["level"]), i)),
        lambda i: i.isNotNull(),
    )
    rows = rows.withColumn("starts", starts)
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("lines"))
    passages = F.transform("starts", lambda s, k: F.struct(F.get("lines", s)["level"].alias("level"), F.slice("lines", s + 1, end(k) - s)["line"].alias("lines")))
    own = F.array_join(F.filter("lines", lambda x: x["level"] == 0)["line"], "\n")
    return rows.withColumn("own", F.trim(own)).withColumn("passages", F.filter(passages, lambda p: p["level"] > 0)).drop("lines", "starts")


def reply_threads(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message, without its quotes: ``conv_id``, ``thread`` (turn of the message that
    opened the thread), ``turn``, ``depth`` (replies since), ``reply_to`` (turn of the message it
    answers), ``role``, ``text``, and ``formatted``, the same in chat form. Sorted by ``(conv_id,
    thread, turn)``, every reply follows what it answers.

    The outermost quote whose words an earlier message of the conversation said decides; among
    such quotes the longest. A message that quotes nothing known opens a thread. Rows repeated in full are
    one message. Without a ``conv_id`` or ``turn`` a message is a thread of its own; a
    NULL text is empty.
    """
    shared_dir(messages.sparkSession)
    rows = messages.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.coalesce(text, F.lit("")).alias("text")).distinct()
    rows = split_quotes(rows.withColumn("id", F.xxhash64("conv_id", "turn", "role", "text"))).drop("text")
    rows = stored(rows, "split_messages")
    placed = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")

    said = F.array_distinct(F.array_append(F.transform(F.split("own", "\n"), passage_hash), passage_hash(F.col("own"))))
    first = placed.select("conv_id", F.explode(said).alias("hash"), F.struct("turn", "id").alias("at")).where("hash IS NOT NULL")
    first = first.groupBy("conv_id", "hash").agg(F.min("at").alias("source"))

    part = lambda p, x: F.struct(p["level"].alias("level"), passage_hash(x).alias("hash"), F.length(x).alias("size"))
    parts = F.flatten(F.transform("passages", lambda p: F.array_append(F.transform(p["lines"], lambda x: part(p, x)), part(p, F.array_join(p["lines"], " ")))))
    quoted = placed.select("conv_id", "id", "turn", F.explode(parts).alias("q")).select("conv_id", "id", "turn", "q.*").where("hash IS NOT NULL")
    answers = quoted.join(first, ["conv_id", "hash"]).where("source.turn < turn")
    answers = answers.groupBy("id").agg(F.max(F.struct((-F.col("level")).alias("near"), "size", "source")).alias("best"))
    answers = answers.select("id", F.col("best.source.id").alias("parent"), F.col("best.source.turn").alias("reply_to")).checkpoint()

    roots = answers.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"))
    while True:
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        roots = roots.join(above, "root", "left").select("id", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")).checkpoint()
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    opened = roots.join(rows.select(F.col("id").alias("root"), F.col("turn").alias("thread")), "root").select("id", "thread", "depth")
    out = rows.join(answers.select("id", "reply_to"), "id", "left").join(opened, "id", "left")
    return out.select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "reply_to", "role",
        F.col("own").alias("text"), F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "own").alias("formatted"),
    )
