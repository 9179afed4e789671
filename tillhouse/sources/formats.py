"""Parse the full text of a CSV or JSON file into an array of rows, each an array of fields, with the header row first.

Header spelling and column order vary widely between managers' files, but Spark's readers apply one
schema to all files and return partial data from truncated ones. Files are therefore parsed with column
expressions, which handle any number of layouts in a single pass. Malformed input returns null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

# CSV grammar. A field is quoted only if it starts with a quote; quotes inside it are escaped by doubling.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTE_PATTERN = rf'(?<![^,\r\n])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,\r\n])"'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTE_PATTERN})++'
_BALANCED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_QUOTE_PATTERN})*+\z'

# JSON string and number tokens, each with its text in a capture group. To avoid rescanning input,
# unterminated strings also match and a number cannot start inside another.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\[\s\S]?+)*+)"?+'
_JSON_NUMBER_PATTERN = (
    r"(?<!\d)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,}\]])"
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _unquote_field(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, rf'"({_QUOTED_CONTENT_PATTERN})"([^,]*+)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def _split_csv_record(record: Column) -> Column:
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def parse_csv_rows(text: Column) -> Column:
    """Parse CSV text into rows, skipping empty lines. Return null if a quote is unclosed."""
    records = regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    return when(
        ~text.contains('"') | text.rlike(_BALANCED_QUOTES_PATTERN),
        transform(records, _split_csv_record),
    )


def _parse_json_objects(text: Column) -> Column:
    """Parse JSON into maps of marked values. Return null unless the text is exactly one array of objects."""
    # Mark strings and numbers by rewriting them as strings with a leading space. This preserves the original
    # digits of numbers and ensures that only a nested value can start with a bracket.
    marked = regexp_replace(
        text, f"{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}", '" $1$2"'
    )
    # from_json ignores trailing content after the first value. Wrap the text in an array and append an
    # unmarked sentinel key, which is reached only if the text is a single complete value.
    wrapped = concat(lit("["), marked, lit(', [{"end": null}]]'))
    parsed = from_json(
        wrapped, "ARRAY<ARRAY<MAP<STRING, STRING>>>", {"allowSingleQuotes": "false"}
    )

    def extract_objects(pair: Column) -> Column:
        has_sentinel = map_contains_key(get(get(pair, 1), 0), "end")
        return when(has_sentinel & forall(get(pair, 0), isnotnull), get(pair, 0))

    return _bind_once(parsed, extract_objects)


def _decode_json_value(marked: Column) -> Column:
    is_nested = marked.startswith("[") | marked.startswith("{")
    return when(marked.startswith(" "), substr(marked, lit(2))).when(~is_nested, marked)


def parse_json_rows(text: Column, key_filter: Callable[[Column], Column]) -> Column:
    """Parse a JSON array of objects into rows, with keys that pass ``key_filter`` as headers. Nested values become null."""

    def tabulate(objects: Column) -> Column:
        def build_rows(keys: Column) -> Column:
            rows = transform(
                objects,
                lambda obj: transform(keys, lambda key: try_element_at(obj, key)),
            )
            return transform(
                array_prepend(rows, keys),
                lambda row: transform(row, _decode_json_value),
            )

        all_keys = array_distinct(flatten(transform(objects, map_keys)))
        return _bind_once(F.filter(all_keys, key_filter), build_rows)

    return _bind_once(_parse_json_objects(text), tabulate)
