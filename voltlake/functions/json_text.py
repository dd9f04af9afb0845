"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in
an array with its own checksum as the second element. The checksum is parsed at that position only if the
input was exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A Unicode noncharacter, reserved for internal use by applications.
DECIMAL_MARKER = "\ufdd0"
DECIMAL_PREFILTER_PATTERN = r"[\[,:]\s*+-?[0-9]++[.eE]"
DECIMAL_PREFIX_PATTERN = (
    r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
)
DECIMAL_PATTERN = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"


def quote_decimals(text: Column) -> Column:
    """Quote JSON decimals as marked strings to preserve their digits, since Spark would parse them as doubles."""
    quoted = F.regexp_replace(
        text,
        rf"{DECIMAL_PREFIX_PATTERN}{DECIMAL_PATTERN}(?=\s*+[,\]}}])",
        f'$1"{DECIMAL_MARKER}$2{DECIMAL_MARKER}"',
    )
    return F.when(text.rlike(DECIMAL_PREFILTER_PATTERN), quoted).otherwise(text)


def restore_decimals(value: Column) -> Column:
    """Undo :func:`quote_decimals` in a parsed value, or in the JSON string of a nested value."""
    restored = F.regexp_replace(
        value, f'"?{DECIMAL_MARKER}{DECIMAL_PATTERN}{DECIMAL_MARKER}"?', "$1"
    )
    return F.when(value.contains(DECIMAL_MARKER), restored).otherwise(value)


def parse_strict_json(text: Column | str) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value with no duplicate keys."""
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )

    def verify_and_unwrap(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(pair, "$[1]", "string") == checksum
        return F.when(checksum_matches, F.try_variant_get(pair, "$[0]", "variant"))

    # Transform a one-element array so the pair is parsed only once despite being referenced twice.
    return F.get(F.transform(F.array(wrapped), verify_and_unwrap), 0)


def canonical_json(text: Column | str) -> Column:
    """Normalise whitespace, escapes and key order in a JSON string. Return null for invalid JSON."""
    return F.to_json(parse_strict_json(text))


def string_array(value: Column) -> Column:
    """Cast a variant to a string array, returning null unless it is an array of only strings and nulls."""
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array, value.try_cast("array<string>"))


def object_fields(text: Column) -> Column:
    """Parse a JSON object into a map of string values, returning null if the input is not an object.

    Numbers keep their original digits. Looking up a duplicate key returns its first value.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), quote_decimals(text), F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )

    def verify_and_unwrap(pair: Column) -> Column:
        fields = F.transform_values(
            F.get(pair, 0), lambda _, value: restore_decimals(value)
        )
        return F.when(F.get(pair, 1)["seal"] == checksum, fields)

    return F.get(
        F.transform(
            F.array(
                F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
            ),
            verify_and_unwrap,
        ),
        0,
    )


def integer_field(text: Column | str, key: str) -> Column:
    """Extract ``key`` from a JSON object, returning null unless its value is an integer that fits a bigint."""
    value = F.try_variant_get(parse_strict_json(text), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
