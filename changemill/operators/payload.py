"""Strict parsing of JSON objects stored in string columns."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# The field name is random so that input data cannot collide with it.
_SENTINEL = f"end_{secrets.token_hex(8)}"

# A number may lose precision as a double if it has an exponent, or more than 15 digits around its decimal point.
_HIGH_PRECISION_NUMBER_PATTERN = r"[.eE](?<=\d.)(?:(?<!\.)[-+]?\d|\d{6}|(?<=\d{11}\.))"
_NEXT_DECIMAL_PATTERN = (
    r"""(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)"
)

# `from_json` coerces objects, arrays, booleans and numbers to strings. Three checks detect this, each more expensive
# and run on fewer rows than the last: the final character, a regex match, and re-parsing the JSON. They must stay in
# separate branches, because Spark eagerly evaluates subexpressions that several fields share under an AND for every row.
_STRING_TYPE_GUARD_SQL = r"""
    CASE
      WHEN contains('}}]e0123456789', right({value}, 1)) IS NOT TRUE THEN {value}
      WHEN {value} NOT RLIKE r'\A([\[{{]|(true|false|-?\d[\d.]*(E-?\d+)?)\z)' THEN {value}
      WHEN schema_of_variant(try_variant_get(try_parse_json({text}), '$.{field}')) <> 'STRING' THEN NULL
      ELSE {value}
    END
"""


def with_parsed_json(df: DataFrame, name: str, json_col: str, schema: str) -> DataFrame:
    """Parse ``json_col`` into the column ``name`` using ``schema``, a struct or map type.

    The result is null unless the input is exactly one JSON object. ``from_json`` ignores trailing content, so the
    input is parsed as the first element of an array whose second element must be the sentinel. Struct schemas get an
    extra field for it. The result goes through a generator because Catalyst would otherwise inline the parsing into
    every filter on one of its fields.
    """
    if schema.startswith("struct<"):
        schema = f"{schema.removesuffix('>')}, {_SENTINEL} boolean>"
    wrapped = F.expr(f"""concat('[', {json_col}, ',{{"{_SENTINEL}":true}}]')""")
    values = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    validated_value = F.expr(
        f"IF(size({name}) = 2 AND get({name}, 1).{_SENTINEL} IS NOT NULL, get({name}, 0), NULL)"
    )
    return df.withColumn(name, F.explode(F.array(values))).withColumn(
        name, validated_value
    )


def escape_decimals(json: Column) -> Column:
    """Escape decimals in JSON text so that parsing does not round them to doubles.

    If any number could lose precision, every decimal is converted to a string wrapped in its own object.
    """
    escaped = F.regexp_replace(json, _NEXT_DECIMAL_PATTERN, f'$1{{"{_SENTINEL}":"$2"}}')
    return F.when(
        json.rlike(_HIGH_PRECISION_NUMBER_PATTERN) & json.rlike(r"\A\s*\{"), escaped
    ).otherwise(json)


def unescape_decimals(json: Column) -> Column:
    """Restore the original number literals in a JSON fragment parsed from the output of ``escape_decimals``."""
    restored = F.regexp_replace(json, rf'\{{"{_SENTINEL}":"([^"]*)"\}}', "$1")
    return F.when(json.contains(_SENTINEL), restored).otherwise(json)


def extract_typed_field(
    parsed_col: str, json_col: str, field: str, dtype: str
) -> Column:
    """Extract a field from the ``with_parsed_json`` result for ``json_col``, or null on a JSON type mismatch."""
    value = f"{parsed_col}.{field}"
    return F.expr(
        _STRING_TYPE_GUARD_SQL.format(value=value, text=json_col, field=field)
        if dtype == "string"
        else value
    )
