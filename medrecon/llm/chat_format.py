"""Chat transcripts as single training strings with a loss mask.

A turn holds typed content parts: text, or an image, audio clip or document given by
reference.  Parts are flattened in order; a part that is not text leaves a placeholder in the
string and a row in the list of attachments, with the number of tokens it will expand to.

Layout of one turn: ``<|turn|>role<|body|>content<|end|>``.  Control strings that occur inside
a role or a text are made harmless by one backslash after their first character (one more if
there are some already), which ``unescape`` takes out again; all other text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: image tile, second of audio, page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
#: What follows the first character of a control string, of this layout or of other common ones.
_CONTROL = r"\\*(?:\|\w+\|>|/?s>|/?INST\]|/?SYS>)"
PART_TYPE = "array<struct<kind:string,text:string,uri:string,units:int>>"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, rf"([<\[])(?={_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL})", "$1")


def text_parts(text: Column) -> Column:
    """Content parts of a plain text turn."""
    part = F.struct(
        F.lit("text").alias("kind"),
        text.alias("text"),
        F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("int").alias("units"),
    )
    return F.array(part).cast(PART_TYPE)


def _flat(parts: Column) -> Column:
    """What the parts leave in the string.  An unknown kind leaves its text, null leaves nothing.

    Texts that follow one another are escaped as one, so no control string arises between them."""

    def visit(s: Column, part: Column) -> Column:
        known = F.coalesce(part["kind"].isin(*UNIT_TOKENS), F.lit(False))
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        return F.struct(
            F.when(known, F.concat(s["done"], escape(s["open"]), placeholder)).otherwise(s["done"]).alias("done"),
            F.when(known, "").otherwise(F.concat(s["open"], F.coalesce(part["text"], F.lit("")))).alias("open"),
        )

    none = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, none, visit, lambda s: F.concat(s["done"], escape(s["open"])))


def _attachments(parts: Column) -> Column:
    """Reference and expanded token count of every part that is not text, in order."""
    rates = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    return F.transform(
        F.filter(parts, lambda p: p["kind"].isin(*UNIT_TOKENS)),
        lambda p: F.struct(
            p["kind"].alias("kind"),
            p["uri"].alias("uri"),
            (rates[p["kind"]] * F.coalesce(p["units"], F.lit(1))).cast("long").alias("tokens"),
        ),
    )


def format_chats(turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation from rows ``conv_id, turn, role, parts``.

    Returns ``conv_id, formatted, loss_spans, attachments, attachment_tokens``.  A loss span is
    the start (from 1) and length, in characters of ``formatted``, of the content of a turn by
    one of ``learn_roles``.  Turns follow ``turn``, nulls first, then role and content; repeated
    rows stay repeated turns.  A null role, text or part list counts as empty, a null
    ``conv_id`` is one conversation, and other columns are ignored.  A conversation is one
    value of the result, so it has to fit in memory.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PART_TYPE))
    flat = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            _flat(parts).alias("content"),
            _attachments(parts).alias("files"),
        ).alias("t"),
    )
    ordered = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY))
    spans = F.aggregate(
        F.transform(
            "turns",
            lambda t: F.struct(
                F.length(head(t)).alias("head"),
                F.length(t["content"]).alias("size"),
                t["role"].isin(*learn_roles).alias("learn"),
            ),
        ),
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + t["head"] + t["size"] + len(END)).alias("at"),
            F.when(
                t["learn"],
                F.concat(
                    s["spans"],
                    F.array(F.struct((s["at"] + t["head"]).alias("start"), t["size"].alias("length"))),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )
    body = F.transform("turns", lambda t: F.concat(head(t), t["content"], F.lit(END)))
    files = F.flatten(F.transform("turns", lambda t: t["files"]))
    return ordered.select(
        "conv_id",
        F.array_join(body, "").alias("formatted"),
        spans.alias("loss_spans"),
        files.alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, f: n + f["tokens"]),
    )


def parse_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>`` read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|end\|>")
    turns = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), BODY, 1)).alias("role"),
            unescape(F.regexp_replace(t, r"(?s)^.*?<\|body\|>", "")).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without a gap."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), ""
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats text conversations (``conv_id, turn, role, text``) and reads them back.

    Returns per conversation ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``, all taken from the formatted string and its loss mask, so equal digests
    of the source rows prove that formatting loses nothing.
    """
    rows = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    parsed = format_chats(rows).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        parse_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
