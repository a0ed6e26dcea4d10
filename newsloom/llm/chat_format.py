"""Write conversations as marked-up training text, and read them back.

A message is a list of typed parts. Text parts are escaped, so nothing in them can pass for
a control string; image, audio and document parts become placeholders. What a placeholder
stands for is recorded beside the text, with the number of tokens it will expand to. Turns
marked for the loss are those of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A part of a message: its type, its text or reference, and its units (tiles, seconds, pages).
PART_TYPE = "struct<type:string,value:string,units:bigint>"
#: Tokens that one unit of an attachment expands to.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without ``<`` and ``[``, with which all control strings start."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit("["), F.lit("&lsqb;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&lsqb;"), F.lit("[")), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A message that is a single text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("value"), F.lit(0).cast("long").alias("units")))


def _visited(part: Column) -> Column:
    """A part as it appears in the training text; all unknown types share one placeholder."""
    value, kind = F.coalesce(part["value"], F.lit("")), part["type"]
    known = F.when(kind.isin(*UNIT_TOKENS), kind).otherwise("other")
    return F.when(kind == "text", escaped(value)).otherwise(F.concat(F.lit("<|"), known, F.lit("|>")))


def format_conversations(
    messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts"
) -> DataFrame:
    """One training text per conversation: the id, ``formatted`` and ``attachments``.

    ``parts`` holds the message as an array of ``PART_TYPE``. Turns follow ``turn``, equal
    ones role and content. An attachment has its turn's place, its own place in the turn,
    type, reference and expanded ``tokens``; an unknown type expands to one token. Null
    roles, parts and values count as empty; messages with a null id form one conversation.
    Other columns are ignored.
    """
    tokens = lambda p: F.coalesce(
        *(F.when(p["type"] == kind, F.greatest(F.coalesce(p["units"], F.lit(1)), F.lit(1)) * n) for kind, n in UNIT_TOKENS.items()), F.lit(1).cast("long")
    )
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(parts_col, F.array().cast(f"array<{PART_TYPE}>")).alias("parts"))
    turns = messages.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    write = lambda t: F.concat(F.lit(_TURN), escaped(t["role"]), F.lit(_TEXT), F.array_join(F.transform(t["parts"], _visited), ""), F.lit(_END))
    attached = F.flatten(
        F.transform(
            "turns",
            lambda t, i: F.filter(
                F.transform(
                    t["parts"],
                    lambda p, k: F.struct(i.alias("turn"), k.alias("part"), p["type"].alias("type"), p["value"].alias("reference"), tokens(p).alias("tokens")),
                ),
                lambda a: ~a["type"].eqNullSafe("text"),
            ),
        )
    )
    return turns.select(id_col, F.array_join(F.transform("turns", write), "").alias("formatted"), attached.alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text as an array of ``role``, ``text`` and ``in_loss``."""
    marked = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    body = lambda t: F.regexp_replace(F.split(t, r"<\|text\|>")[1], r"<\|end\|>$", "")
    role = lambda t: unescaped(F.split(t, r"<\|text\|>")[0])
    return F.transform(marked, lambda t: F.struct(role(t).alias("role"), unescaped(body(t)).alias("text"), (role(t) == "assistant").alias("in_loss")))


def formatted_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of what is read back from each training text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; the loss
    columns cover the texts of the assistant's turns in order.
    """
    turns = formatted.select(id_col, "formatted", read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t["in_loss"]), lambda t: t["text"]), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return turns.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
        digest(learnt).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
