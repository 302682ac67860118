"""Credential detection and redaction using only native Spark expressions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong rules are
reported wherever they match. Weak rules produce too many false positives for that, so they are
reported only when an interval join finds a complementary part nearby in the same paragraph.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from viewtide.llm.expressions import extract_substrings, gaps, let, prefix_sums
from viewtide.llm.staging import stored
from viewtide.llm.texts import sanitize_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: [SECRET],
    SECRET: [IDENTIFIER, ENDPOINT],
    ENDPOINT: [SECRET],
}
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"
PARAGRAPH_BREAK_PATTERN = r"\n[\x20\t\r]*+\n"
SPANS_SCHEMA = "array<struct<start: int, kind: int, end: int>>"


class SecretRule(NamedTuple):
    """A regex rule. A match counts only if capture ``group`` has at least ``shortest`` characters."""

    name: str
    role: str
    strong: bool
    pattern: str
    group: int = 0
    shortest: int = 0


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
SECRET_NAME_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)"
IDENTIFIER_NAME_PATTERN = r"(?i)(?:user(?:name)?|login|(?:account|client|key)_?id)"
VALUE = "[A-Za-z0-9+/_.=-]"
BASE64 = "[A-Za-z0-9+/]"
MAILBOX = "[A-Za-z0-9_.+-]"
HOST = "[A-Za-z0-9.-]*[A-Za-z0-9]"
IPV4_PATTERN = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"

# Rule order breaks ties between spans with the same start offset.
SECRET_RULES = (
    SecretRule(
        "assign",
        SECRET,
        True,
        f"{SECRET_NAME_PATTERN}{ASSIGNMENT_PATTERN}({VALUE}+)",
        group=2,
        shortest=12,
    ),
    SecretRule("access", IDENTIFIER, True, "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", SECRET, True, "[0-9a-f]{16,}"),
    SecretRule(
        "short_secret",
        SECRET,
        False,
        f"{SECRET_NAME_PATTERN}{ASSIGNMENT_PATTERN}{VALUE}{{4,11}}+(?!{VALUE})",
    ),
    SecretRule(
        "bare_key",
        SECRET,
        False,
        f"(?<!{BASE64})(?=[A-Za-z+/]*[0-9]){BASE64}{{40}}(?!{BASE64})",
    ),
    SecretRule(
        "account",
        IDENTIFIER,
        False,
        f"{IDENTIFIER_NAME_PATTERN}{ASSIGNMENT_PATTERN}[A-Za-z0-9_.@-]{{3,}}",
    ),
    SecretRule("email", IDENTIFIER, False, f"(?<!{MAILBOX}){MAILBOX}++@{HOST}"),
    SecretRule(
        "endpoint", ENDPOINT, False, f"(?:(?<=://){HOST}|{IPV4_PATTERN})(?::[0-9]+)?"
    ),
)
STRONG_RULE_NAMES = tuple(rule.name for rule in SECRET_RULES if rule.strong)


def scan_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and the credential ``spans`` ``(kind, start, end)`` found in each ``text``.

    Offsets are in code points with an exclusive end. Spans are sorted by start, then by their order
    in ``SECRET_RULES``. A weak match requires a non-overlapping complementary match at most
    ``reach`` characters away. Each input row produces one output row, including duplicates and null
    ids, and matches are never linked across rows. A null or empty text has no spans. Other columns
    are ignored. Texts are never truncated, and empty input produces no rows.
    """
    rule_names = lit([rule.name for rule in SECRET_RULES])

    def with_rule_name(span: Column) -> Column:
        return struct(
            rule_names[span["kind"]].alias("kind"), span["start"], span["end"]
        )

    spans = transform("spans", with_rule_name).cast(
        "array<struct<kind: string, start: int, end: int>>"
    )
    return _detect_secret_spans(docs, ["doc_id"], reach).select(
        "row.doc_id", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, length_column: str | None = None
) -> DataFrame:
    """Replace each run of overlapping credential spans in ``text`` with a single placeholder.

    If ``length_column`` is given, it is recomputed for redacted rows. Rows without spans, including
    those with null text, pass through unchanged, as do all other columns.
    """
    text = col("row.text")
    redacted_text = let(
        _merge_overlapping_spans(col("spans")),
        lambda spans: _redact_spans(make_valid_utf8(text), spans),
    )

    def update_row(new_text: Column) -> Column:
        row = col("row").withField("text", new_text)
        return row.withField(length_column, length(new_text)) if length_column else row

    output_row = when(F.size("spans") > 0, let(redacted_text, update_row)).otherwise(
        col("row")
    )
    return _detect_secret_spans(docs, ["*"], reach).select(inline(array(output_row)))


def _detect_secret_spans(docs: DataFrame, carried: list[str], reach: int) -> DataFrame:
    """Return the ``carried`` pass-through columns as a ``row`` struct, with its detected ``spans``."""
    candidates_df = stored(
        docs.select(
            monotonically_increasing_id().alias("number"),
            struct(*carried).alias("row"),
            let(sanitize_text(), _find_candidate_spans).alias("found"),
        )
    ).select("number", "row", "found.*")
    resolved_df = candidates_df.filter(F.size("weak") == 0)
    unresolved_df = candidates_df.filter(F.size("weak") > 0)
    linked_df = unresolved_df.join(_confirmed(unresolved_df, reach), "number", "left")
    spans = coalesce(sort_array(concat("strong", "confirmed")), "strong")
    return (
        resolved_df.select("row", "strong")
        .union(linked_df.select("row", spans))
        .toDF("row", "spans")
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return a text's ``strong`` spans, candidate ``weak`` spans and paragraph ``breaks``.

    Only a secret can confirm a weak identifier or endpoint. Those rules are therefore skipped for
    texts without a secret, which also keeps such texts out of the join.
    """

    def match_rules(is_strong: bool, *roles: str) -> Column:
        return concat(
            *(
                _find_rule_matches(text, rule_index, rule)
                for rule_index, rule in enumerate(SECRET_RULES)
                if rule.strong == is_strong and rule.role in roles
            )
        )

    def build_candidates(secret_spans: Column) -> Column:
        def with_breaks(weak_spans: Column) -> Column:
            strong_spans = sort_array(
                concat(secret_spans["strong"], match_rules(True, IDENTIFIER, ENDPOINT))
            )
            breaks = _find_rule_matches(
                text, 0, SecretRule("break", "", False, PARAGRAPH_BREAK_PATTERN)
            )["start"]
            breaks_if_weak = when(F.size(weak_spans) > 0, breaks)
            return struct(
                strong_spans.alias("strong"),
                weak_spans.alias("weak"),
                breaks_if_weak.alias("breaks"),
            )

        has_secret = F.size(secret_spans["strong"]) + F.size(secret_spans["weak"]) > 0
        all_weak_spans = concat(
            secret_spans["weak"], match_rules(False, IDENTIFIER, ENDPOINT)
        )
        return let(
            when(has_secret, all_weak_spans).otherwise(secret_spans["weak"]),
            with_breaks,
        )

    secret_spans = struct(
        match_rules(True, SECRET).alias("strong"),
        match_rules(False, SECRET).alias("weak"),
    )
    return let(secret_spans, build_candidates)


def _find_rule_matches(text: Column, number: int, kind: SecretRule) -> Column:
    """Return the spans of a rule's leftmost non-overlapping matches, tagged with its index ``number``.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def string_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string))

    def group_lengths(group: int) -> Column:
        return string_lengths(regexp_extract_all(text, lit(kind.pattern), group))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            string_lengths(split(text, kind.pattern)), 1, F.size(match_lengths)
        )
        ends = prefix_sums(
            zip_with(gap_lengths, match_lengths, lambda gap, size: gap + size)
        )
        spans = zip_with(
            ends, match_lengths, lambda end, size: struct(end - size, lit(number), end)
        )
        if kind.shortest:
            meets_min_length = transform(
                group_lengths(kind.group), lambda size: size >= kind.shortest
            )
            spans = array_compact(
                zip_with(meets_min_length, spans, lambda keep, span: when(keep, span))
            )
        return when(F.size(match_lengths) > 0, spans.cast(SPANS_SCHEMA)).otherwise(
            array().cast(SPANS_SCHEMA)
        )

    return let(group_lengths(0), build_spans)


def _confirmed(rows: DataFrame, reach: int) -> DataFrame:
    """Return each row's weak spans with a complementary match within ``reach`` in the same paragraph.

    Offsets are bucketed into bins of ``reach + 1`` characters. The bin is part of the join key, so
    each span is compared with only a few others.
    """
    roles = lit([rule.role for rule in SECRET_RULES])
    bin_width = reach + 1
    complementary_roles = lit([COMPLEMENTARY_ROLES[rule.role] for rule in SECRET_RULES])

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / bin_width), floor(end / bin_width))
        ).alias("cell")

    spans_df = rows.select(
        "number",
        inline(_assign_paragraph_scopes(concat("strong", "weak"), col("breaks"))),
    )
    start, rule_index, end = (col("span")[field] for field in ("start", "kind", "end"))
    lookup_df = spans_df.select(
        "*", roles[rule_index].alias("role"), explode_bins(start, end)
    )
    lookup_df = lookup_df.withColumnRenamed("span", "other")
    weak_df = spans_df.filter(~lit([rule.strong for rule in SECRET_RULES])[rule_index])
    probe_df = weak_df.withColumn("role", explode(complementary_roles[rule_index]))
    probe_df = probe_df.select("*", explode_bins(start - reach, end + reach))
    distance = greatest(col("other.start") - end, start - col("other.end"))
    pairs_df = probe_df.join(lookup_df, ["number", "scope", "role", "cell"])
    in_range_df = pairs_df.filter(distance.between(0, reach))
    return in_range_df.groupBy("number").agg(collect_set("span").alias("confirmed"))


def _assign_paragraph_scopes(spans: Column, breaks: Column) -> Column:
    """Pair each ``span`` with its ``scope``, the number of paragraph breaks before it."""

    def assign_scopes(markers: Column) -> Column:
        scopes = prefix_sums(
            transform(markers, lambda marker: (marker["kind"] < 0).cast("int"))
        )
        scoped_markers = zip_with(
            markers,
            scopes,
            lambda marker, scope: struct(marker.alias("span"), scope.alias("scope")),
        )
        return F.filter(scoped_markers, lambda entry: entry["span"]["kind"] >= 0)

    break_markers = transform(
        breaks, lambda offset: struct(offset, lit(-1), offset)
    ).cast(SPANS_SCHEMA)
    return let(sort_array(concat(spans, break_markers)), assign_scopes)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Return spans that cover the same characters, with non-decreasing starts and ends."""
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def should_keep_gap(gap: Column, index: Column) -> Column:
        return (gap["start"] < gap["end"]) | (index == 0) | (index == F.size(spans))

    def redact(valid_text: Column) -> Column:
        kept_gaps = F.filter(gaps(spans, length(valid_text)), should_keep_gap)
        return array_join(extract_substrings(valid_text, kept_gaps), PLACEHOLDER)

    return let(text, redact)
