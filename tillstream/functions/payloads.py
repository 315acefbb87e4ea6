"""Parsing and serialization of JSON message payloads."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

STRING_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}

# A random sentinel that producers cannot predict, so it will not collide with payload content.
_NUMBER_MARKER = f"m{uuid4().hex[:16]}"

# The parser re-serializes unquoted numbers. Only integers and short decimals are guaranteed to round-trip unchanged.
_UNSAFE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d{8,}+[.eE][-+.\deE]++|-?\d++(?!\.\d[1-9]?\b)[.eE][-+.\deE]++)\s*+[,\]}]"
# A much cheaper check that rules out most payloads. Matches values starting with whitespace, "[", "-" or a float.
_UNSAFE_NUMBER_PREFILTER = r':[^"{](?:(?<=[\s\[-])|\d*+[.eE])'
_BEFORE_NUMBER_PATTERN = r'\G((?:[^-"\d]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,\]}])"


def string_struct_type(*names: str) -> str:
    """Return a DDL struct type that reads every field as a string, whether or not its JSON value is quoted."""
    return (
        "struct<" + ", ".join(f"{name}: string" for name in dict.fromkeys(names)) + ">"
    )


def parse_object(payload: Column | str, schema: str) -> Column:
    """Parse the payload as the struct or map type ``schema``. Return null unless it is exactly one JSON object.

    Unquoted numbers keep their original text, so ``1.10`` does not become ``1.1`` and no amount is converted through
    a double. The first field of a struct must be a string.

    The result is a generator expression that yields one value per row, which blocks predicate pushdown. If a filter
    were pushed through a plain projection, each of its conditions would parse the payload again.
    """
    marked_payload = F.regexp_replace(
        payload, _BEFORE_NUMBER_PATTERN + _NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )

    def parse(needs_quoting: Column) -> Column:
        """Parse the payload, first quoting and marking all its numbers if any of them might not round-trip."""
        parsed = _parse_strict_json(
            F.coalesce(F.when(needs_quoting, marked_payload), payload), schema
        )
        return F.transform(
            parsed,
            lambda body: F.when(
                needs_quoting, _strip_number_markers(body, schema)
            ).otherwise(body),
        )

    has_unsafe_number = F.regexp_like(
        payload, F.lit(_UNSAFE_NUMBER_PREFILTER)
    ) & F.regexp_like(payload, F.lit(_UNSAFE_NUMBER_PATTERN))
    return F.explode(F.transform(F.array(has_unsafe_number), parse)[0])


def _parse_strict_json(payload: Column, schema: str) -> Column:
    """Return a single-element array containing the parsed object, or containing null if the payload is invalid.

    On its own, ``from_json`` ignores trailing text and treats a malformed payload like an empty object. To detect
    both, the payload is parsed as the first element of an array whose second element must be a sentinel. The few
    payloads flagged as corrupt are parsed again with an empty struct, to tell syntax errors from type mismatches.
    """
    data_type = DataType.fromDDL(schema)
    sentinel_field = (
        data_type[0].name if isinstance(data_type, StructType) else _NUMBER_MARKER
    )
    wrapped = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['),
        payload,
        F.lit(f',{{"{sentinel_field}":"{_NUMBER_MARKER}"}}]}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_NUMBER_MARKER} array<{schema}>, trouble string",
        _STRICT_JSON_OPTIONS,
    )
    syntax_check = F.from_json(
        wrapped,
        f"{_NUMBER_MARKER} array<struct<>>, trouble string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_body(envelope: Column) -> Column:
        body = F.get(envelope[_NUMBER_MARKER], 0)
        sentinel = F.get(envelope[_NUMBER_MARKER], 1)
        return F.when(
            (sentinel[sentinel_field] == _NUMBER_MARKER)
            & (envelope["trouble"].isNull() | syntax_check["trouble"].isNull()),
            body,
        )

    return F.transform(F.array(parsed), extract_body)


def _strip_number_markers(body: Column, schema: str) -> Column:
    """Remove the number markers. Within nested JSON that was read as a string, also remove the added quotes."""
    return F.from_json(
        F.regexp_replace(
            F.to_json(body), rf'\\"{_NUMBER_MARKER}([^\\]++)\\"|{_NUMBER_MARKER}', "$1"
        ),
        schema,
    )


def has_field(fields: Column | str, name: str) -> Column:
    """Return whether a parsed object contains the key ``name``, even if its value is null."""
    return F.coalesce(F.map_contains_key(fields, name), F.lit(False))


def to_message(**fields: Column) -> Column:
    """Serialize the fields to compact JSON, casting values to strings and keeping null fields."""
    string_struct = F.struct(
        *[value.cast("string").alias(name) for name, value in fields.items()]
    )
    return F.to_json(string_struct, {"ignoreNullFields": "false"})
