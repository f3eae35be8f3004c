"""Chat formatting: conversations of typed content parts become one training text each.

A turn is a role and an ordered list of parts (text, image, audio, document). A
visitor per part kind turns each part into a segment of the output: text is
written with its control strings escaped, every other kind leaves a placeholder
and an attachment record with its reference and the number of tokens that it
expands to. Segments carry the loss mask: only text that an assistant wrote is
trained on.

    <|turn|>role<|body|>text <|image|> more text<|end|>

All control strings start with ``<|``. Inside texts and roles a backslash is
doubled and ``<|`` is written ``<\\|``, so no text can open or close a turn and
``unescape`` restores it exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

PART_TYPE = (
    "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
)


@dataclass(frozen=True)
class ExpansionRates:
    """How many tokens a model spends on an attachment."""

    patch_pixels: int = 28
    audio_tokens_per_second: float = 12.5
    tokens_per_page: int = 1024


def escape(text: Column) -> Column:
    """``text`` without any ``<``, so that no texts can join to a control string; null becomes the empty text."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """The exact text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A plain text as a content part."""
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), *[F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")]).cast(PART_TYPE)


def _visitors(rates: ExpansionRates) -> dict[str, Callable[[Column], Column]]:
    """Token count of each attachment kind; unknown sizes count as one unit."""
    patches = lambda side: F.ceil(F.coalesce(side, F.lit(1)) / rates.patch_pixels)
    return {
        "image": lambda p: patches(p["width"]) * patches(p["height"]),
        "audio": lambda p: F.ceil(F.coalesce(p["seconds"], F.lit(1.0)) * rates.audio_tokens_per_second),
        "document": lambda p: F.coalesce(p["pages"], F.lit(1)) * rates.tokens_per_page,
    }


def _segment(text: Column, trained: Column, kind: Column | None = None, ref: Column | None = None, tokens: Column | None = None) -> Column:
    null = F.lit(None)
    return F.struct(
        text.alias("text"),
        trained.alias("trained"),
        (null if kind is None else kind).cast("string").alias("kind"),
        (null if ref is None else ref).cast("string").alias("ref"),
        (null if tokens is None else tokens).cast("long").alias("tokens"),
    )


def _visit(part: Column, trained: Column, rates: ExpansionRates) -> Column:
    written = _segment(escape(part["text"]), trained)
    for kind, count in _visitors(rates).items():
        placeholder = _segment(F.lit(f"<|{kind}|>"), F.lit(False), F.lit(kind), part["ref"], count(part))
        written = F.when(part["kind"] == kind, placeholder).otherwise(written)
    return written


def format_conversations(turns: DataFrame, rates: ExpansionRates = ExpansionRates()) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id, n_turns, formatted (the whole text), segments (its pieces in
    order, each with its loss mask in ``trained``) and attachments (kind, ref,
    tokens, in order of their placeholders). Turns are ordered by ``turn``, then
    role, then content; a null turn comes first, a null role is written empty,
    a turn without parts has an empty text, and repeated rows are repeated turns.
    Parts of an unknown kind count as text. Other columns are ignored.

    Each turn is formatted before the shuffle, so the grouping only orders and
    joins finished segments. A conversation is one row of the result and must
    fit into one.
    """
    trained = F.coalesce(F.col("role") == "assistant", F.lit(False))
    fixed = lambda *texts: F.array(_segment(F.concat(*texts), F.lit(False)))
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    written = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.col("role"),
            F.concat(
                fixed(F.lit(TURN), escape(F.col("role")), F.lit(BODY)),
                F.transform(parts, lambda p: _visit(p, trained, rates)),
                fixed(F.lit(END)),
            ).alias("segments"),
        ).alias("turn"),
    )
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    flat = whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten("turns.segments").alias("segments"))
    return flat.select(
        "conv_id",
        "n_turns",
        F.array_join("segments.text", "").alias("formatted"),
        F.transform("segments", lambda s: F.struct(s["text"].alias("text"), s["trained"].alias("trained"))).alias("segments"),
        F.transform(
            F.filter("segments", lambda s: s["kind"].isNotNull()),
            lambda s: F.struct(s["kind"].alias("kind"), s["ref"].alias("ref"), s["tokens"].alias("tokens")),
        ).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs written in a formatted text, unescaped, in order."""
    quoted = lambda control: control.replace("|", "\\|")
    pieces = F.filter(F.split(formatted, quoted(TURN)), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        sides = F.split(piece, quoted(BODY))
        return F.struct(unescape(sides[0]).alias("role"), unescape(F.substring_index(sides[1], END, 1)).alias("text"))

    return F.transform(pieces, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from their texts and loss masks.

    Two exports hold the same training data if these rows agree: turns_sha256 is
    taken over role, newline, text, newline per turn, loss_sha256 over the
    trained text.
    """
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = conversations.select("conv_id", "formatted", turns.alias("turns"), trained_text(F.col("segments")).alias("loss"), "attachments")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
    )
