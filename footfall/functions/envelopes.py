"""Parse and serialize JSON event envelopes: ``{"event": ..., "properties": {six fields}}``."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from footfall.functions.moments import FRACTIONAL_SECONDS_PATTERN, parse_timestamp
from footfall.schemas import EVENT_DETAILS, TEXT, VISITOR, build_schema

PROPERTIES = ("time", VISITOR, *EVENT_DETAILS)
ENVELOPE_SCHEMA = build_schema(
    event=TEXT, properties=build_schema(**dict.fromkeys(PROPERTIES, TEXT))
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_PREFIX = "s"

_ENVELOPE_LIST_SCHEMA = build_schema(data=ArrayType(ENVELOPE_SCHEMA))
_TEXT_LIST_SCHEMA = build_schema(data=ArrayType(TEXT))
_PREFIXED_TEXT_LIST_SCHEMA = build_schema(**{f"{STRING_PREFIX}data": ArrayType(TEXT)})

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Matches numbers that Spark would parse as a double, or as plain 0, and then serialize differently.
_LOSSY_NUMBER = (
    r"(?<![\w.+-])"
    r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0)"
    r"(?=\s*+[,\]}])"
)
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:"{_STRING_CONTENT}"|(?!{_LOSSY_NUMBER})[^"])*+)({_LOSSY_NUMBER})'
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` via a lambda variable, so Spark evaluates ``value`` only once."""
    return F.get(F.transform(F.array(value), func), 0)


def _parse_preserving_numbers(
    text: Column,
    parse: Callable[[Column], Column],
    restore: Callable[[Column, Column], Column],
) -> Column:
    """Parse JSON, preserving numbers as written: the id ``12345678.0`` must keep its digits.

    Most inputs are parsed unchanged. In the rest, each lossy number outside a string is quoted and
    wrapped in two sentinels, which ``restore`` strips from the parsed values. The sentinel is the
    hash of the input, so it cannot collide with the input's content.
    """

    def parse_with_sentinel(sentinel: Column) -> Column:
        replacement = F.concat(
            F.lit('$1"<'), sentinel, F.lit("$2<"), sentinel, F.lit('"')
        )
        escaped_text = F.coalesce(
            F.regexp_replace(text, F.lit(_UP_TO_LOSSY_NUMBER), replacement), text
        )
        return _evaluate_once(
            parse(escaped_text),
            lambda value: F.when(sentinel.isNull(), value).otherwise(
                restore(value, sentinel)
            ),
        )

    return _evaluate_once(
        F.when(text.rlike(r"[.eE-][-+0-9]++\s*+[,\]}]"), F.md5(text)),
        parse_with_sentinel,
    )


def _strip_sentinel(value: Column, seal: Column) -> Column:
    delimiter = F.concat(F.lit("<"), seal)
    quote = F.lit('"')
    return reduce(
        F.replace,
        (F.concat(quote, delimiter), F.concat(delimiter, quote), delimiter),
        value,
    )


def _strip_envelope_sentinels(envelope: Column, seal: Column) -> Column:
    properties = (
        _strip_sentinel(envelope.properties[name], seal).alias(name)
        for name in PROPERTIES
    )
    event = _strip_sentinel(envelope.event, seal)
    fields = event.alias("event"), F.struct(*properties).alias("properties")
    return F.when(envelope.isNotNull(), F.struct(*fields))


def _parse_single_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a struct; return null unless it is exactly one JSON object fitting ``schema``.

    Spark's JSON readers ignore content after the first value, so the text is wrapped in an array
    with an end marker, its hash. The marker is the second and last item only for a single value.
    """

    def parse_with_marker(marker: Column) -> Column:
        suffix = F.concat(F.lit(',{"end_of_list":"'), marker, F.lit('"}]}'))
        wrapped = F.concat(F.lit('{"list":['), text, suffix)
        wrapper_schema = build_schema(
            list=ArrayType(build_schema(schema, end_of_list=TEXT)), malformed=TEXT
        )

        def extract_first_item(parsed: Column) -> Column:
            item = F.get(parsed.list, 0)
            parsed_marker = F.get(parsed.list, 1).end_of_list
            is_single_value = (
                parsed.malformed.isNull()
                & (F.size(parsed.list) == 2)
                & (parsed_marker == marker)
            )
            fields = (item[name].alias(name) for name in schema.names)
            return F.when(is_single_value & item.isNotNull(), F.struct(*fields))

        options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"}
        return _evaluate_once(
            F.from_json(wrapped, wrapper_schema, options), extract_first_item
        )

    return _evaluate_once(F.md5(text), parse_with_marker)


def prefix_json_strings(text: Column) -> Column:
    """Prepend ``STRING_PREFIX`` to every JSON string and key.

    When values are then parsed as strings, the first character identifies their original JSON type.
    """
    return F.regexp_replace(text, f'"({_STRING_CONTENT})"', f'"{STRING_PREFIX}$1"')


def _item_texts(body: Column) -> Column:
    """Return each item of an object's ``data`` array as JSON text; strings keep their quotes."""

    def to_json_text(item: Column, prefixed_item: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(item)), F.lit("[]"))
        return F.when(prefixed_item.startswith(STRING_PREFIX), quoted).otherwise(item)

    prefixed_body = F.from_json(
        prefix_json_strings(body), _PREFIXED_TEXT_LIST_SCHEMA, STRICT_JSON_OPTIONS
    )
    items = F.from_json(body, _TEXT_LIST_SCHEMA, STRICT_JSON_OPTIONS).data
    return F.zip_with(
        items, prefixed_body[_PREFIXED_TEXT_LIST_SCHEMA.names[0]], to_json_text
    )


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON object."""
    return _parse_single_object(text, StructType()).isNotNull()


def parse_envelope(text: Column) -> Column:
    """Parse a single envelope, returning null if the text is not a JSON object.

    Keys outside the schema are dropped, and non-string values become strings. Valid lines are parsed
    once; the rest are reparsed to distinguish malformed JSON from non-object ``properties``.
    """

    def parse(line: Column) -> Column:
        permissive_result = F.when(
            is_json_object(text),
            F.from_json(line, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS),
        )
        return F.coalesce(
            _parse_single_object(line, ENVELOPE_SCHEMA), permissive_result
        )

    return _parse_preserving_numbers(text, parse, _strip_envelope_sentinels)


def parse_envelope_list(body: Column) -> Column:
    """Parse the envelopes in an API response's ``data`` array; the result is empty if it has none.

    A single non-object item makes Spark reject the whole array, so parsing falls back to one item at
    a time. Such an item yields an envelope with no values, even if it is a string of envelope JSON.
    """

    def parse(text: Column) -> Column:
        bulk_result = F.from_json(text, _ENVELOPE_LIST_SCHEMA, STRICT_JSON_OPTIONS).data
        per_item_result = F.transform(
            _item_texts(text),
            lambda item: F.when(
                item.startswith("{"),
                F.from_json(item, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS),
            ),
        )
        return F.coalesce(bulk_result, per_item_result, F.array())

    def restore(envelopes: Column, sentinel: Column) -> Column:
        return F.transform(
            envelopes, lambda envelope: _strip_envelope_sentinels(envelope, sentinel)
        )

    return _parse_preserving_numbers(body, parse, restore)


def parse_envelope_texts(document: Column) -> Column:
    """Split a JSON array into one JSON string per item; return null if it is not a valid array."""

    def restore(items: Column, sentinel: Column) -> Column:
        return F.transform(items, lambda item: _strip_sentinel(item, sentinel))

    wrapped = F.concat(F.lit('{"data":'), document, F.lit("}"))
    is_single_value = is_json_object(
        F.concat(F.lit('{"data":['), document, F.lit("]}"))
    )
    return F.when(
        is_single_value & is_json_object(wrapped),
        _parse_preserving_numbers(wrapped, _item_texts, restore),
    )


def flatten_envelope(envelope: Column) -> Column:
    """Flatten a parsed envelope to a struct of the seven event columns. Invalid times become null."""
    properties = envelope.properties
    return F.struct(
        envelope.event.alias("event"),
        parse_timestamp(properties.time, FRACTIONAL_SECONDS_PATTERN).alias("time"),
        *(properties[name].alias(name) for name in (VISITOR, *EVENT_DETAILS)),
    )


def envelope_text() -> Column:
    """Serialize the seven event columns of the current row as a JSON envelope."""
    return F.to_json(
        F.struct("event", F.struct(*PROPERTIES).alias("properties")),
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        },
    )
