"""Format conversations for training using only native Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, with ``<|im_sep|>`` between their texts. To prevent marker injection, a
backslash is inserted between ``<`` and ``|``, even where backslashes are already present, so the
escaping is reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from viewtide.llm.expressions import extract_substrings, let, prefix_sums
from viewtide.llm.staging import stored
from viewtide.llm.texts import sanitize_text
from viewtide.operators.skew import lookup_join

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
TRAINED_ROLE = "assistant"
TURNS_PER_SEGMENT = 128


def format_conversations(
    turns: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` into one row per ``conv_id``.

    ``formatted`` is the conversation with markers. ``loss_spans`` is its loss mask: the code point
    range ``start`` to ``end`` (exclusive) of each assistant text, excluding markers.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Text is never truncated, and empty input returns no
    rows.

    Long conversations are split into segments that are sorted and formatted in parallel; only the
    formatted segments are aggregated into the final row.
    """
    fragments_df = _build_turn_fragments(turns, turns_per_segment)
    segment_counts = (
        fragments_df.select("conversation", "segment")
        .distinct()
        .groupBy("conversation")
        .count()
    )
    fragments_df = lookup_join(
        fragments_df, stored(segment_counts.filter("count > 1")), "conversation", "left"
    )
    single_segment_df = _merge_fragments(
        fragments_df.filter("count IS NULL"), col("turn"), "conversation"
    )
    segments_df = _merge_fragments(
        fragments_df.filter("count > 1"), col("turn"), "conversation", "segment"
    )
    multi_segment_df = _merge_fragments(
        segments_df, struct("segment", "piece"), "conversation"
    )
    return single_segment_df.unionByName(multi_segment_df).select(
        "conversation.conv_id", *_finalize_fragment(col("piece"))
    )


def format_segments(
    turns: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Like ``format_conversations``, but for conversations too long to fit in one row.

    Each ``segment`` (a range of turn numbers) is formatted independently. Turns with a null turn
    number get a null ``segment``.
    """
    fragments_df = _build_turn_fragments(turns, turns_per_segment)
    return _merge_fragments(
        fragments_df, col("turn"), "conversation", "segment"
    ).select(
        "conversation.conv_id",
        col("segment.number").alias("segment"),
        *_finalize_fragment(col("piece")),
    )


def escape_markers(text: Column) -> Column:
    """Escape ``text`` so that it contains no markers."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape_markers``."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original ``(role, text)`` turns."""

    def extract_turns(message: Column) -> Column:
        role = url_decode(message[0])
        texts = split(message[1], _quote_regex(SEPARATOR))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    def split_role_and_body(message: Column) -> Column:
        return split(substring_index(message, END, 1), "\n", 2)

    messages = array_remove(split(formatted, _quote_regex(START)), "")
    return flatten(transform(transform(messages, split_role_and_body), extract_turns))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss mask, with no separator."""
    return array_join(
        transform(extract_substrings(formatted, loss_spans), unescape), ""
    )


def _build_turn_fragments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    """Return ``conversation``, ``segment`` and a ``turn`` struct of sort key and fragment."""
    role = url_encode(sanitize_text("role"))
    text = escape_markers(sanitize_text())
    spans = F.filter(
        array(_make_span(lit(0), length(text))), lambda _: role == TRAINED_ROLE
    )
    sort_key = struct(isnull("turn"), "turn", sanitize_text("role")).alias("order")
    segment_number = floor(col("turn") / turns_per_segment).alias("number")
    return turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        struct(isnull("turn"), segment_number).alias("segment"),
        struct(sort_key, _make_fragment(role, role, text, spans).alias("piece")).alias(
            "turn"
        ),
    )


def _finalize_fragment(fragment: Column) -> list[Column]:
    """Add a fragment's outer markers and return its ``formatted`` and ``loss_spans`` columns."""
    header = _format_header(fragment["first_role"])
    return [
        concat(header, fragment["body"], lit(END)).alias("formatted"),
        _shift_spans(fragment["spans"], length(header)).alias("loss_spans"),
    ]


def _merge_fragments(df: DataFrame, sortable_fragment: Column, *keys: str) -> DataFrame:
    """Sort each group's fragments and concatenate them into a single ``piece`` column."""

    def concat_fragments(fragments: Column) -> Column:
        def prepend_delimiter(fragment: Column, index: Column) -> Column:
            same_role = get(fragments, index - 1)["last_role"] == fragment["first_role"]
            message_boundary = concat(lit(END), _format_header(fragment["first_role"]))
            delimiter = (
                when(index == 0, "")
                .when(same_role, SEPARATOR)
                .otherwise(message_boundary)
            )
            return concat(delimiter, fragment["body"])

        def rebase_spans(fragment: Column, end: Column) -> Column:
            return _shift_spans(fragment["spans"], end - length(fragment["body"]))

        def build_merged_fragment(parts: Column) -> Column:
            end_offsets = prefix_sums(transform(parts, lambda part: length(part)))
            roles = fragments[0]["first_role"], element_at(fragments, -1)["last_role"]
            spans = flatten(zip_with(fragments, end_offsets, rebase_spans))
            return _make_fragment(*roles, array_join(parts, ""), spans)

        return let(transform(fragments, prepend_delimiter), build_merged_fragment)

    fragments = sort_array(collect_list(sortable_fragment))["piece"]
    return df.groupBy(*keys).agg(let(fragments, concat_fragments).alias("piece"))


def _make_fragment(
    first_role: Column, last_role: Column, body: Column, spans: Column
) -> Column:
    """Build a fragment: consecutive formatted turns without the first header or last end marker."""
    fields = {
        "first_role": first_role,
        "last_role": last_role,
        "body": body,
        "spans": spans,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _format_header(role: Column) -> Column:
    return concat(lit(START), role, lit("\n"))


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _shift_spans(spans: Column, offset: Column) -> Column:
    return let(
        offset,
        lambda n: transform(spans, lambda s: _make_span(s["start"] + n, s["end"] + n)),
    )


def _quote_regex(marker: str) -> str:
    return rf"\Q{marker}\E"
