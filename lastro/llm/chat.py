"""Format conversations with typed content parts as training text, using only Spark built-in functions.

Each turn is rendered as ``<|turn|>role<|says|>content<|end|>``. A visitor flattens its parts in order: text is
kept, while images, audio and documents become placeholders whose URI and token count are recorded.

Control tokens in roles and text are escaped by adding a backslash after the first character of any potential
control token: ``<|end|>`` becomes ``<\\|end|>``. Nothing else changes, so removing one backslash restores the input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.llm.tasks import as_valid_utf8
from lastro.operators.iteration import step
from lastro.operators.joins import semi_join, anti_join

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
_MARKERS_PER_TURN = 3
_ROW_KEY_COLUMNS = "conv_id", "segment"

# Matches what follows the opening bracket of a control token, for this template and for Llama-style tokenizers.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"([<\[])(\\*+){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\$2"
    )


def unescape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL_TOKEN_LOOKAHEAD}", "$1$2")


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the type of a content part."""

    def __call__(self, part: Column) -> Column:
        part_type = F.lower(part["type"])
        return (
            F.when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(
                (part_type == "document")
                | (~part_type.eqNullSafe("text") & part["uri"].isNotNull()),
                self.document(part),
            )
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into a struct of ``type``, ``written`` (the rendered string), ``uri`` and ``tokens``.

    An attachment with an unknown or non-positive size counts as one tile, second or page. Token counts for text
    are estimated from its byte length.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 800
    bytes_per_token: int = 4

    @staticmethod
    def _flat(
        part_type: str, rendered: Column, uri: Column, token_count: Column
    ) -> Column:
        fields = (
            F.lit(part_type).alias("type"),
            rendered.alias("written"),
            uri.alias("uri"),
        )
        return F.struct(*fields, token_count.cast("bigint").alias("tokens"))

    def _placeholder(self, part_type: str, part: Column, token_count: Column) -> Column:
        return self._flat(
            part_type, F.lit(f"<|{part_type}|>"), part["uri"], token_count
        )

    def text(self, part: Column) -> Column:
        text = F.make_valid_utf8(F.coalesce(part["text"], F.lit("")))
        estimated_tokens = F.ceil(F.octet_length(text) / self.bytes_per_token)
        return self._flat(
            "text",
            escape_control_tokens(text),
            F.lit(None).cast("string"),
            estimated_tokens,
        )

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            F.greatest(F.ceil(part[dim] / self.tile_pixels), F.lit(1))
            for dim in ("width", "height")
        )
        return self._placeholder(
            "image", part, tiles_x * tiles_y * self.tokens_per_tile
        )

    def audio(self, part: Column) -> Column:
        seconds = F.when(
            (part["seconds"] > 0) & (part["seconds"] < 2**31), part["seconds"]
        ).otherwise(1)
        return self._placeholder(
            "audio", part, F.ceil(seconds * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        pages = F.greatest(part["pages"], F.lit(1)).cast("bigint")
        return self._placeholder("document", part, pages * self.tokens_per_page)


def with_text_parts(messages: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each message's ``text`` in a single text part."""
    part = F.struct(F.lit("text"), as_valid_utf8("text"), *[F.lit(None)] * 5).cast(
        PART_SCHEMA
    )
    return messages.withColumn("parts", F.array(part))


def _explode_message_parts(
    messages: DataFrame, visitor: PartVisitor, turns_per_row: int | None
) -> DataFrame:
    """Return one row per part, with its template prefix and suffix and the position of its turn."""
    segment = (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("bigint")
    )
    parts = F.when(F.size("parts") > 0, F.col("parts")).otherwise(F.array(F.lit(None)))
    flat_parts = F.transform(parts, lambda part: visitor(part)).alias("flat")
    turns = messages.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        as_valid_utf8("role").alias("role"),
        flat_parts,
    )
    turn_window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy(
        F.col("turn").asc_nulls_last(), "role", "flat"
    )
    numbered = turns.withColumn(
        "place", F.row_number().over(turn_window) - 1
    ).withColumn("types", F.col("flat.type"))
    exploded = numbered.select(
        *_ROW_KEY_COLUMNS,
        "role",
        "place",
        "types",
        F.posexplode("flat").alias("index", "part"),
    )
    index = F.col("index")
    is_text = F.col("part.type") == "text"
    turn_header = F.concat(
        F.lit(TURN), escape_control_tokens(F.col("role")), F.lit(SAYS)
    )
    prefix = (
        F.when(index == 0, turn_header)
        .when(is_text & (F.get("types", index - 1) == "text"), "\n")
        .otherwise("")
    )
    return exploded.withColumns(
        {
            "before": prefix,
            "after": F.when(index == F.size("types") - 1, END).otherwise(""),
        }
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartFlattener(),
    target_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Apply the chat template and return one row per conversation.

    ``messages`` must have ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART_SCHEMA``.

    The result has ``formatted``; ``loss_spans``, the ``start`` and ``length`` in code points of each text part from
    ``target_role``; ``attachments`` with ``start``, ``turn`` (zero-based), ``type``, ``uri`` and ``tokens``, in
    placeholder order; ``n_turns``; and ``expanded_tokens``, the token count with all placeholders expanded.
    If ``turns_per_row`` is set, each conversation is split into one row per ``segment`` (``turn // turns_per_row``),
    which distributes very long conversations across tasks.

    Turns are sorted by turn number, nulls last, with ties broken by role and content. Duplicate rows are kept.
    A null role, text, part or parts array is treated as empty, and messages with a null ``conv_id`` form one
    conversation. A part of unknown type is treated as a document if it has a ``uri`` and as text otherwise.
    Adjacent text parts are separated by a newline. Other input columns are dropped.
    """
    rendered = F.concat("before", "part.written", "after")
    offset_window = (
        Window.partitionBy(*_ROW_KEY_COLUMNS)
        .orderBy("place", "index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(
        F.sum(F.length(rendered)).over(offset_window), F.lit(0)
    ) + F.length("before")
    parts_with_offsets = _explode_message_parts(
        messages, visitor, turns_per_row
    ).withColumn("start", start)

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    is_text = F.col("part.type") == "text"
    length = F.length("part.written").alias("length")
    attachment_fields = (
        "start",
        F.col("place").alias("turn"),
        "part.type",
        "part.uri",
        "part.tokens",
    )
    return parts_with_offsets.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.array_join(
            collect_sorted(F.lit(True), "place", "index", rendered.alias("string"))[
                "string"
            ],
            "",
        ).alias("formatted"),
        collect_sorted(is_text & (F.col("role") == target_role), "start", length).alias(
            "loss_spans"
        ),
        collect_sorted(~is_text, *attachment_fields).alias("attachments"),
        F.count_if(F.col("index") == 0).alias("n_turns"),
        (
            F.sum("part.tokens") + _MARKERS_PER_TURN * F.count_if(F.col("index") == 0)
        ).alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and ``text``. Placeholders remain in the text."""
    raw_turns = F.split(formatted, r"<\|turn\|>")
    turns = F.transform(
        F.slice(raw_turns, 2, 2**31 - 2),
        lambda turn: F.split(turn, r"<\|(?:says|end)\|>"),
    )
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape_control_tokens(turn[0]).alias("role"),
            unescape_control_tokens(turn[1]).alias("text"),
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, in order and without a separator.

    Spans are sliced from fixed-width UTF-32, because each UTF-8 offset would require a scan from the start.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        # Decode the preceding character too, so that a leading U+FEFF is not mistaken for a byte order mark.
        span_bytes = utf32.substr(
            (4 * span["start"] - 3).cast("int"), 4 * span["length"] + 4
        )
        return unescape_control_tokens(
            F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2))
        )

    encoded = F.array(F.encode(formatted, "UTF-32"))
    return F.array_join(
        F.transform(
            encoded,
            lambda utf32: F.transform(
                loss_spans, lambda span: extract_span(utf32, span)
            ),
        )[0],
        "",
    )


def _parse_conversations(conversations: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    parsed = conversations.select(
        "*",
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("learned"),
    )
    return parsed.selectExpr(
        *_ROW_KEY_COLUMNS,
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS said",
        "learned",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(formatted)) AS formatted_chars",
        "bigint(size(attachments)) AS n_attachments",
        "expanded_tokens",
    )


def _compute_digests(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )


def compute_export_digests(conversations: DataFrame) -> DataFrame:
    """Parse ``formatted`` and ``loss_spans`` and return counts and SHA-256 digests for auditing an export.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline.
    """
    return _compute_digests(_parse_conversations(conversations))


def compute_round_trip_digests(
    messages: DataFrame, turns_per_row: int = 4_096
) -> DataFrame:
    """Format the messages and return ``compute_export_digests`` for each full conversation.

    Conversations with more than ``turns_per_row`` messages are formatted and parsed in parallel segments, with the
    same result. Partial SHA-256 digests cannot be merged, so the turn text and loss text are still collected
    into a single row per conversation.
    """
    keyed = messages.select(
        F.struct("conv_id").alias("key"), "conv_id", "turn", "role", "parts"
    )
    skewed_keys, metrics = step(
        keyed.groupBy("key").count().filter(F.col("count") > turns_per_row),
        any=F.count("*"),
    )
    if not metrics["any"]:
        return compute_export_digests(format_conversations(messages))

    def concat_segments(column: str) -> Column:
        return F.array_join(
            F.sort_array(
                F.collect_list(F.struct(F.isnull("segment"), "segment", column))
            )[column],
            "",
        )

    segments = _parse_conversations(
        format_conversations(
            semi_join(keyed, skewed_keys, "key"), turns_per_row=turns_per_row
        )
    )
    long_conversations = segments.groupBy("conv_id").agg(
        *[concat_segments(column).alias(column) for column in ("said", "learned")],
        *[
            F.sum(column).alias(column)
            for column in (
                "n_turns",
                "formatted_chars",
                "n_attachments",
                "expanded_tokens",
            )
        ],
    )
    return _compute_digests(long_conversations).unionByName(
        compute_export_digests(
            format_conversations(anti_join(keyed, skewed_keys, "key"))
        )
    )
