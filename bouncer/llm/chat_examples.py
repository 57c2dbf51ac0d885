"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only its reply is trained on (``loss_start`` to ``loss_end``
in characters). Turns after the last assistant turn come out as one example
without a reply, so no turn is lost.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.
Strings in a text that a template or tokenizer could take for control strings
get a backslash inside, and backslashes are doubled; ``unescape`` undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# After the bracket that opens one of these control strings, a backslash is put: <s> </s> [INST] [/INST] <<SYS>> <</SYS>> <|...|>
CONTROL = r"([<\[])(?=/?s>|/?INST\]|</?SYS>>|\|)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example (from 1), text, loss_start, loss_end, last.

    ``turns`` has conv_id, turn, role and text; NULL text and roles count as
    empty, NULL turn numbers come first, and rows that share a turn number
    keep the order of role and text. Rows with NULL conv_id form one
    conversation. An example without a reply has loss_start = loss_end.
    ``last`` marks the example that holds the whole conversation. A
    conversation has to fit in a task's memory, as its last example holds it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    # A line break inside a role would end it.
    head = lambda t: F.concat(F.lit("<s>"), F.regexp_replace(escape(t.role), "\n", " "), F.lit("\n"))
    written = lambda t: F.struct(
        F.concat(head(t), escape(t.text), F.lit("</s>")).alias("text"),
        F.char_length(head(t)).alias("head"),
        (t.role == "assistant").alias("reply"),
    )
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    conversations = conversations.select("conv_id", F.transform("turns", written).alias("turns"))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.get("turns", i - 1).reply | (i == count))
    examples = conversations.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    target = F.get("turns", F.col("end") - 1)
    return examples.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        F.array_join(F.transform(F.slice("turns", 1, F.col("end")), lambda t: t.text), "").alias("text"),
        target.reply.alias("reply"),
        (F.char_length(target.text) - target.head).alias("tail"),
        (F.col("end") == count).alias("last"),
    ).select(
        "conv_id",
        "example",
        "text",
        (F.char_length("text") - F.when(F.col("reply"), F.col("tail")).otherwise(4)).alias("loss_start"),
        (F.char_length("text") - 4).alias("loss_end"),
        "last",
    )


def read_turns(text: Column) -> Column:
    """The turns of an example, as an array of role and text."""
    parts = F.slice(F.split(text, "<s>"), 2, F.size(F.split(text, "<s>")))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(F.regexp_replace(F.regexp_replace(p, "^[^\n]*\n", ""), "</s>$", "")).alias("text"),
        ),
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """What a reader of ``chat_examples`` finds in each conversation: its turns, and all text under the loss mask."""
    loss = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.select(
        "conv_id", "example", unescape(loss).alias("loss"), F.char_length("text").alias("chars"),
        F.when(F.col("last"), read_turns(F.col("text"))).alias("turns"),
    )
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    found = read.select(
        "conv_id", "example", "loss", "chars",
        F.size("turns").alias("n_turns"), F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
    ).groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("loss"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    replies = F.array_join(F.transform("loss", lambda x: x.loss), "")
    return found.select(
        "conv_id", "n_turns", "turns_sha256", F.char_length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
