"""Chat formatting: conversations with typed content parts as training text.

Each turn becomes `<|im_start|>role\\ntext<|im_end|>\\n`. Only the template
writes `<|`: inside texts every `<|` gets a backslash after the `<` (and
`<\\|` one more, and so on), so no text can pretend to be a marker and reading
back restores every text exactly. Adjacent text parts are joined first: what
spells a marker only across two of them is escaped as well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
# Tokens that a model spends on one unit: an image tile, a second, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escaped(text: Column) -> Column:
    """`text` without any marker of the template."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """One text as typed content parts; null counts as empty."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                    F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))
    return F.array(part).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _body(parts: Column) -> Column:
    """The written form of a turn's parts: escaped text with a placeholder for each attachment.

    Until the joined text is escaped, NUL stands for the `<` of a placeholder,
    and `NUL >` for a NUL of the text itself. An underscore in a kind is
    written %5F, so that no kind spells a marker of the template."""
    def visit(part: Column) -> Column:
        kind = F.replace(F.url_encode(part["kind"]), F.lit("_"), F.lit("%5F"))
        text = F.replace(F.coalesce(part["text"], F.lit("")), F.lit("\0"), F.lit("\0>"))
        return F.when(_is_text(part), text).otherwise(F.concat(F.lit("\0|"), kind, F.lit("|>")))

    joined = escaped(F.array_join(F.transform(parts, visit), ""))
    return F.replace(F.replace(joined, F.lit("\0|"), F.lit("<|")), F.lit("\0>"), F.lit("\0"))


def _attachment(part: Column, unit_tokens: dict[str, int]) -> Column:
    each = F.lit(1)
    for kind, tokens in unit_tokens.items():
        each = F.when(part["kind"] == kind, tokens).otherwise(each)
    units = F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    (each * units.cast("long")).alias("tokens"))


def format_chats(turns: DataFrame, unit_tokens: dict[str, int] = UNIT_TOKENS,
                 learn: str = "assistant") -> DataFrame:
    """One row for each conversation: its text, loss mask and attachments.

    `turns` has conv_id, turn, role and parts (`PARTS`; `text_part` makes them
    from plain text). A part of any kind but text leaves a placeholder
    `<|kind|>`; `attachments` lists them in the order of the placeholders with
    reference and expanded token count. `loss_spans` are the code points of
    the turns of the role `learn`: `start` counts from the conversation's
    begin, `offset` from that of its turn.

    Turns are ordered by turn (null first), ties by role and content; repeated
    rows are kept. Null roles, parts and texts count as empty, a null conv_id
    as one conversation. Other columns are ignored."""
    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.url_encode(F.coalesce("role", F.lit("")))
    written = turns.select(
        "conv_id", "turn", (F.coalesce("role", F.lit("")) == learn).alias("learned"),
        F.concat(F.lit(BEGIN), role, F.lit("\n")).alias("head"),
        _body(parts).alias("body"),
        F.transform(F.filter(parts, lambda p: ~_is_text(p)),
                    lambda p: _attachment(p, unit_tokens)).alias("attachments"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "head", "body", F.to_json("attachments"))
    length = F.length("head") + F.length("body") + len(END)
    placed = written.select(
        "*", (F.row_number().over(in_order) - 1).alias("at"),
        (F.sum(length.cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
         - length).alias("start"))
    span = F.struct("at", (F.col("start") + F.length("head")).alias("start"),
                    F.length("head").alias("offset"), F.length("body").alias("length"))
    rows = F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(END)).alias("block"), "attachments",
        F.when(F.col("learned"), span).alias("span"))))
    return placed.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id",
        F.array_join("rows.block", "").alias("formatted"),
        F.filter("rows.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("rows.attachments").alias("attachments"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Formatted conversations read back: `turns` (role, text) and `loss_text`.

    `loss_text` is all text under the loss mask, unescaped. Placeholders of
    attachments stay in the texts as they are."""
    blocks = F.split("formatted", r"<\|im_end\|>\n")
    held = formatted.withColumn("blocks", F.slice(blocks, 1, F.size(blocks) - 1))

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.substring(head, len(BEGIN) + 1, 1 << 30))
        text = F.substr(block, F.length(head) + 2)
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    def learned(span: Column) -> Column:
        return unescaped(F.substr(F.get("blocks", span["at"]), span["offset"] + 1, span["length"]))

    return held.withColumns({
        "turns": F.transform("blocks", turn),
        "loss_text": F.array_join(F.transform("loss_spans", learned), ""),
    }).drop("blocks")
