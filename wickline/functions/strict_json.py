"""Strict JSON parsing with Spark's built-in parsers.

Both built-in parsers stop after the first value and ignore trailing content. To detect it, the
input is parsed as the first element of an array whose second element is a sentinel (`seal`), the
hash of the input. The sentinel is parsed in second position only if the input was exactly one value.

Handling duplicate keys requires a session set up by `wickline.session.configure_session`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.logic import let

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_NON_FINITE_PATTERN = r"(?:NaN|-?Infinity)"
_UNQUOTED_NON_FINITE_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_NON_FINITE_PATTERN})[^"])*+){_NON_FINITE_PATTERN}'


def parse(text: Column) -> Column:
    """Parse `text` as a variant; return null unless it is exactly one valid JSON value."""
    return let(
        F.try_parse_json(_wrap_with_sentinel(text)),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1].seal", "string") == _sentinel_hash(text),
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def parse_object(text: Column, fields: str) -> Column:
    """Parse the declared `fields` of a JSON object; null unless `text` is exactly one object.

    A field that does not match the schema becomes null without affecting the others.
    Declare leaf fields as `string` to accept any value as text, or `variant` to check their type.
    Input that matches the schema is read in one streaming pass; the rest needs a full parse.
    """
    parsed_json = F.from_json(
        F.concat(F.lit('{"pair":'), _wrap_with_sentinel(text), F.lit("}")),
        f"pair array<struct<{fields}, seal: string>>, misfit string",
        _STRICT_OPTIONS,
    )
    return let(
        parsed_json,
        lambda parsed: F.when(
            parsed["misfit"].isNull()
            & (F.get(parsed["pair"], 1)["seal"] == _sentinel_hash(text)),
            F.get(parsed["pair"], 0).dropFields("seal"),
        ).otherwise(F.try_variant_get(parse(text), "$", f"struct<{fields}>")),
    )


def members(value: Column) -> Column:
    """Return the members of a variant object as a map, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def member(value: Column, key: str) -> Column:
    """Return a member of a variant object: SQL null if missing, a variant null for a JSON null."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def member_elements(value: Column, key: str) -> Column:
    """Return the elements of an array member, or null if it is missing or not an array."""
    return F.try_variant_get(value, f"$.{key}", "array<variant>")


def as_text(value: Column) -> Column:
    """Return a variant's string value, or null for any other type."""
    return F.when(is_text(value), value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return a variant's boolean value, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def is_text(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def is_unsigned(value: Column, max_digits: int) -> Column:
    """Check for an unsigned integer of at most `max_digits` digits; see `rewrite_negative_zero`."""
    is_in_range = value.try_cast("long").between(0, 10**max_digits - 1)
    return (F.schema_of_variant(value) == "BIGINT") & is_in_range


def rewrite_negative_zero(text: Column) -> Column:
    """Rewrite `-0` as `-1`, as parsing drops its sign. May alter strings, but not JSON validity."""
    return F.regexp_replace(text, r"(?<![eE])-0(?![\d.eE])", "-1")


def rewrite_non_finite(text: Column) -> Column:
    """Replace unquoted NaN and Infinity with a valid JSON number that overflows to infinity."""
    return F.regexp_replace(text, _UNQUOTED_NON_FINITE_PATTERN, "$1 1e999 ")


def decimal_to_double(text: Column) -> Column:
    """Parse a decimal string; unlike a plain cast, return null for forms like `1d` or `0x1p3`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _sentinel_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), _sentinel_hash(text), F.lit('"}]')
    )
