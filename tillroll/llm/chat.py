"""Turn conversations into training examples, one for each assistant reply.

An example holds everything said before a reply as context, and only the reply itself is trainable.  A turn is
written as

    <|role|>
    text</s>

Control strings inside roles and texts get a backslash behind their first character (and a backslash is
doubled), so no text can end a turn or start one, and `unescaped` brings the text back exactly.  All of it is
column expressions.

Turns are ordered by turn, then role, then text; null texts and roles count as empty, and repeated rows are
turns of their own.  Turns behind the last reply form an example without a trainable part, so that nothing of
a conversation is lost.  A conversation is one row while it is formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>\n"
REPLY = "assistant"
#: Places inside <|, |>, <s>, </s>, [INST] and [/INST], behind the first character.
_INSIDE = r"(?<=<)(?=\||/?s>)|(?<=\|)(?=>)|(?<=\[)(?=/?INST\])"


def escaped(text: Column) -> Column:
    """Text in which no control string can be read."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _INSIDE, r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), escaped(role), F.lit("|>\n"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """Examples of `conversations` (conv_id, turn, role, text).

    Columns: conv_id, example (from 1), examples (of the conversation), text, loss_start (code points before
    the reply) and loss_length (code points of the reply as written, 0 if nothing is trainable).
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), empty).alias("role"), F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == REPLY).alias("reply"), header(t["role"]).alias("head"), escaped(t["text"]).alias("body"))).alias("turns"))
    # The length up to each turn's end, added up once for the whole conversation.
    place = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<end:int,size:int,last:boolean>>").alias("found"), F.lit(0).alias("n"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")

    def step(state: Column, t: Column) -> Column:
        end = state["end"] + F.length(t["head"]) + F.length(t["body"]) + len(END)
        last = state["n"] + 1 == F.size("turns")
        cut = F.struct(end.alias("end"), F.when(t["reply"], F.length(t["body"])).otherwise(0).alias("size"), t["reply"].alias("last"))
        found = F.when(t["reply"] | last, F.concat(state["found"], F.array(cut))).otherwise(state["found"])
        return F.struct(end.alias("end"), found.alias("found"), (state["n"] + 1).alias("n"))

    cuts = written.select("conv_id", whole.alias("whole"), F.aggregate("turns", place, step)["found"].alias("cuts"))
    each = cuts.select("conv_id", "whole", F.size("cuts").alias("examples"), F.posexplode("cuts").alias("k", "cut"))
    start = F.when(F.col("cut.last"), F.col("cut.end") - F.col("cut.size") - len(END)).otherwise(F.col("cut.end"))
    return each.select("conv_id", (F.col("k") + 1).alias("example"), "examples", F.substring("whole", F.lit(1), F.col("cut.end")).alias("text"),
                       start.alias("loss_start"), F.col("cut.size").alias("loss_length"))


def reply_of(text: Column, start: Column, length: Column) -> Column:
    """The trainable text of an example as it was said."""
    return unescaped(F.substring(text, start + 1, length))


def turns_of(text: Column) -> Column:
    """The turns of an example, read back as an array of (role, text)."""
    parts = F.filter(F.split(text, END), lambda p: p != "")

    def read(part: Column) -> Column:
        head = F.substring_index(part, "|>\n", 1)
        return F.struct(unescaped(F.substring(head, F.lit(3), F.length(head))).alias("role"),
                        unescaped(F.substring(part, F.length(head) + 4, F.length(part))).alias("text"))

    return F.transform(parts, read)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold, for each conversation, read back from their text.

    n_turns and turns_sha256 (role, line feed, text, line feed for each turn) come from the last example, which
    holds the whole conversation; loss_chars and loss_sha256 from the replies in order; formatted_chars adds up
    all examples.
    """
    reply = reply_of(F.col("text"), F.col("loss_start"), F.col("loss_length"))
    found = examples.groupBy("conv_id").agg(
        F.collect_list(F.when(F.col("example") == F.col("examples"), F.col("text")))[0].alias("whole"),
        F.array_sort(F.collect_list(F.when(F.col("loss_length") > 0, F.struct("example", reply.alias("reply"))))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    loss = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = found.select("conv_id", turns_of(F.col("whole")).alias("turns"), loss.alias("loss"), "formatted_chars")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
