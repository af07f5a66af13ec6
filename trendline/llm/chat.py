"""Turn conversations into training examples, one for each assistant reply.

An example holds the reply and all turns before it; only the reply's text is
trained on. Turns are marked by control strings, and the same strings inside
texts are escaped, so that the turns can be read back from an example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """One more backslash in every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length), one row per reply.

    ``text`` counts in code points and ``loss_start`` from 1. Null roles and texts are
    empty. Turns sort by ``turn``, null first; repeated turn numbers by role and text.
    If turns follow the last reply, or there is none, one more example holds all
    turns and trains on nothing, so every conversation's last example is complete. Rows without a
    conv_id form one conversation. An example is as long as its conversation up to
    there, so a conversation must fit into a task. Other columns are not read.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.regexp_replace(F.regexp_replace(escaped(role), r"\\", r"\\\\"), "\n", r"\\n"), F.lit("\n"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escaped(text).alias("body")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    n = F.size("turns")
    last = whole.select("conv_id", "turns", F.posexplode("turns").alias("at", "t")).filter((F.col("t.role") == reply_role) | (F.col("at") == n - 1))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    context = last.select("conv_id", "at", "t", F.concat(before, F.col("t.head")).alias("context"))
    trained = F.col("t.role") == reply_role
    return context.select("conv_id", F.col("at").alias("example"), F.concat("context", "t.body", F.lit(END)).alias("text"),
                          F.when(trained, F.length("context") + 1).alias("loss_start"), F.when(trained, F.length("t.body")).otherwise(0).alias("loss_length"))


def read_back(examples: DataFrame) -> DataFrame:
    """(conv_id, turns, replies, formatted_chars) from formatted examples: all turns (role, text)
    and the texts trained on, in order."""
    reply = unescaped(F.substring(F.col("text"), F.coalesce("loss_start", F.lit(1)), F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
                                            F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", reply.alias("reply"))))).alias("replies"))
    parts = F.slice(F.split("text", r"<\|im_start\|>", -1), F.lit(2), F.size(F.split("text", r"<\|im_start\|>", -1)))

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.regexp_replace(F.regexp_replace(F.substring(part, F.lit(1), line - 1), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(part, line + 1, F.length(part) - line - len(END))).alias("text"))
    return whole.select("conv_id", F.transform(parts, turn).alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")


def format_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the examples."""
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length(trained).cast("long").alias("loss_chars"),
                       F.sha2(trained, 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"))
