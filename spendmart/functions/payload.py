"""Typed readers for the JSON payloads delivered by the sync service.

Each reader extracts one top-level key from a parsed payload (a Variant column) and yields null for
a missing key, a JSON null or an invalid value. Spark's built-in casts are too lenient for billing
data: they read ``true`` as 1.00, ``7.6`` as campaign 7 and ``2024`` as a date. Values are
therefore validated against the accepted format first, and only the matched text is cast.

Readers return SQL expressions, so DataFrames and persistent catalog views share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, schema_of_variant, substring

from spendmart.functions.money import CHARGE_TYPE

_DIGITS = r'^"?(\d+)"?\z'
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
# Rescaling by an exponent of 100,000 or more would stall a task. Such a number either overflows or
# is effectively zero (e.g. zero times any power of ten). If unquoted, the latter parses to 0.0.
_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})?"
_ZERO = r"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++"
_EFFECTIVELY_ZERO = rf'^(?:-?0\.0|"{_ZERO}"|"{_MANTISSA}[eE]-0*+\d{{6,}}")\z'
# A valid time of day, with or without separators. Any time zone suffix is ignored.
_TIME_OF_DAY = r"(?:[01]?\d|2[0-4])(?::?[0-5]\d(?::?(?:[0-5]\d|60))?)?(?![\d:]).*"
_ISO_DATE = rf"^((?!0000)\d{{4}}-\d\d-\d\d)(?:[T ]{_TIME_OF_DAY})?\z"

# In valid JSON, captures the next number with an exponent or 39+ characters and the text before it.
_UP_TO_LONG_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|[\d.-]{1,38}+(?![\d.eE]))*+)(-?\d[\d.eE+-]*+)'
_NUMBER_MARKER = "spendmart: number "
_END_MARKER = "spendmart: end of payload"

# Maps the three-letter prefix of each SQL type that parsed JSON can have to its JSON type.
_JSON_TYPES = {
    "ARR": "array",
    "BIG": "number",
    "BOO": "boolean",
    "DEC": "number",
    "DOU": "number",
    "OBJ": "object",
    "STR": "string",
    "VOI": "null",
}


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_payload(column: str) -> str:
    """Parse a JSON string column to a Variant, or null if it is malformed or has duplicate keys.

    Spark stops parsing after the first complete value, so it accepts ``{"a": 1} junk``. A flat
    object that ends with its only closing brace cannot have trailing content. Any other input is
    first wrapped in an array with an end marker, to verify that the parser reaches the marker.
    """
    has_one_brace = rf"size(split({column}, '\\}}', 3)) = 2"
    is_flat_object = (
        f"startswith({column}, '{{') AND endswith({column}, '}}') AND {has_one_brace}"
    )
    with_marker = f"""try_parse_json(concat('[', {column}, ',"{_END_MARKER}"]'))"""
    reaches_marker = (
        f"try_variant_get({with_marker}, '$[1]', 'string') = '{_END_MARKER}'"
    )
    return f"CASE WHEN {is_flat_object} OR {reaches_marker} THEN try_parse_json({column}) END"


def parse_payload_once(column: str) -> str:
    """Wrap :func:`parse_payload` in a single-row generator, to be selected as its own column.

    Spark inlines a plain projection into every pushed-down filter, which would parse the payload
    once per field reference. Filters on a generator's output cannot be pushed below it, while
    filters on other columns are still pushed down to the scan.
    """
    return f"explode_outer(array({parse_payload(column)}))"


@dataclass(frozen=True)
class PayloadReader:
    """Builds SQL expressions that extract typed fields from the Variant column ``parsed``.

    A Variant stores numbers with an exponent or more than 38 digits as doubles. If ``source``
    names the original JSON string column, only those numbers are re-read from it, to avoid losing
    precision.
    """

    parsed: str
    source: str | None = None

    def value(self, key: str) -> str:
        """Extract ``key`` as a Variant. A JSON null stays distinct from a missing key."""
        return _get_field(self.parsed, key, "variant")

    def token(self, key: str) -> str:
        """Extract ``key`` as JSON text. Strings keep their quotes."""
        return self._exact(key, f"to_json({self.value(key)})")

    def text(self, key: str) -> str:
        """Extract ``key`` as a decoded, untrimmed string. Non-strings yield their JSON text."""
        return self._exact(key, _get_field(self.parsed, key, "string"))

    def integer(self, key: str) -> str:
        """Extract a 64-bit integer from a whole number or a digit string (``"007"`` is 7)."""
        fast_path = f"try_cast({_regexp_extract(f'to_json({self.value(key)})', _DIGITS)} AS BIGINT)"
        # Strings keep their quotes, so only JSON numbers such as -5 or 1e3 match.
        number = _regexp_extract(
            _regexp_replace(self.token(key), rf"^{_ZERO}\z", "0"), rf"^({_NUMBER})\z"
        )
        rounded = "try_cast(try_cast(n AS DECIMAL(19, 0)) AS BIGINT)"
        is_integer = (
            f"{_significant_digits('n')} = {_significant_digits(f'string({rounded})')}"
        )
        # A lambda keeps this rare case out of codegen; generated code is only fast when it is short.
        fallback = (
            f"transform(array({number}), n -> if({is_integer}, {rounded}, NULL))[0]"
        )
        return f"coalesce({fast_path}, {fallback})"

    def money(self, key: str) -> str:
        """Extract a number, quoted or not, rounded half away from zero to cents; null on overflow."""
        number = _regexp_extract(self.token(key), rf'^"?({_NUMBER})"?\z')
        is_zero = f"to_json({self.value(key)}) RLIKE {sql_string(_EFFECTIVELY_ZERO)}"
        return (
            f"coalesce(try_cast({number} AS {CHARGE_TYPE}), if({is_zero}, 0.00, NULL))"
        )

    def date(self, key: str) -> str:
        """Extract a valid ``yyyy-MM-dd`` date, dropping any time without time zone conversion."""
        return f"try_cast({_regexp_extract(_get_field(self.parsed, key, 'string'), _ISO_DATE)} AS DATE)"

    def _exact(self, key: str, default_expr: str) -> str:
        """Re-parse numbers as strings if the value may contain a double; else use ``default_expr``."""
        if self.source is None:
            return default_expr
        marked_json = _regexp_replace(
            self.source, _UP_TO_LONG_NUMBER, f'$1"{_NUMBER_MARKER}$2"'
        )
        value = (
            f"to_json({_get_field(f'try_parse_json({marked_json})', key, 'variant')})"
        )
        lossless_expr = _regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
        is_lossy = (
            f"left(schema_of_variant({self.value(key)}), 3) IN ('DOU', 'OBJ', 'ARR')"
        )
        return f"CASE WHEN {is_lossy} THEN {lossless_expr} ELSE {default_expr} END"


def json_type(value: Column) -> Column:
    """Return the JSON type of a Variant: string, number, boolean, null, object or array."""
    json_types = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    return json_types[substring(schema_of_variant(value), 1, 3)]


def _get_field(variant_expr: str, key: str, data_type: str) -> str:
    """Extract a top-level field whose key may contain dots or spaces."""
    path = f'$["{key}"]' if "'" in key else f"$['{key}']"
    return f"try_variant_get({variant_expr}, {sql_string(path)}, '{data_type}')"


def _regexp_extract(expr: str, pattern: str) -> str:
    return f"regexp_extract({expr}, {sql_string(pattern)}, 1)"


def _regexp_replace(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, {sql_string(pattern)}, {sql_string(replacement)})"


def _significant_digits(number: str) -> str:
    """Extract the significant digits. Rounding to an integer changes them iff there is a fraction."""
    return f"btrim({_regexp_replace(number, '[eE].*|[.-]', '')}, '0')"
