"""Strict parsing of untrusted JSON objects with Spark's built-in parser.

By default, the parser does not distinguish 5 from "5", ignores trailing content after the first
value, and returns partial results for malformed input. Two steps make it strict. First, every
string is prefixed with a tag that no other value can start with. Second, the text is wrapped in
an array and followed by an untagged sentinel, which is the second element only if the text
contains exactly one value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    rint,
    struct,
    substr,
    when,
)

STRING_TAG = "'"
STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` and return the raw result, to be passed to ``extract_single_object``."""
    tagged = regexp_replace(text, STRING_TOKEN_PATTERN, f'"{STRING_TAG}$1')
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":""}]}'))
    return from_json(
        wrapped, "items array<map<string,string>>, broken string", PARSER_OPTIONS
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the object's members as a map, or null unless the text was exactly one object."""
    has_sentinel = map_contains_key(get(parsed["items"], 1), "end")
    return when(parsed["broken"].isNull() & has_sentinel, get(parsed["items"], 0))


def has_member(members: Column, name: str) -> Column:
    """Check whether a member is present, even if its value is null."""
    return map_contains_key(members, STRING_TAG + name)


def select_members(members: Column, names: Sequence[str]) -> Column:
    """Return the named members as a struct, keeping the last value for duplicate keys."""
    keys = reverse(map_keys(members))
    values = reverse(map_values(members))
    return struct(
        *(
            get(
                values, (array_position(keys, STRING_TAG + name) - 1).cast("int")
            ).alias(name)
            for name in names
        )
    )


def as_string(member: Column) -> Column:
    """Return the untagged value of a string member, or null for any other type."""
    return when(member.startswith(STRING_TAG), substr(member, lit(len(STRING_TAG) + 1)))


def as_integer(member: Column, min_value: int, max_value: int) -> Column:
    """Parse an integer (12, 12.0 or "12") within the inclusive bounds; otherwise return null."""
    digits = when(member.rlike(rf"\A{STRING_TAG}[+-]?[0-9]+\z"), as_string(member))
    number = digits.otherwise(member).try_cast("double")
    return when(
        number.between(min_value, max_value) & (number == rint(number)),
        number.try_cast("long"),
    )
