"""Strict parsing of a column of JSON arrays of objects, inside the JVM.

``from_json`` alone is too permissive when malformed payloads must be quarantined. It ignores
text after the closing bracket, accepts a single object as an array, rewrites ``1.50`` as
``1.5`` and returns a nested object as if it were a string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    substr,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UNQUOTED_VALUE_PATTERN = rf"(?<!\\)({_NUMBER_PATTERN}|true|false)(?!\s*+:)"
_TAG = "="


def explode_objects(df: DataFrame, column: str, fields: Sequence[str]) -> DataFrame:
    """Explode the JSON arrays in ``column`` into one row per element, with a 1-based ``position``.

    Each of ``fields`` becomes a string column: strings are decoded, numbers and booleans are kept
    verbatim, and anything else is null. An empty array produces no rows. A value that is null or
    not a well-formed array of objects produces a single row with position 0.
    """
    # Rewrite every key and scalar as a tagged string. This preserves number formatting and
    # leaves nested values as the only untagged ones.
    tagged_json = regexp_replace(
        column, f"{_STRING_PATTERN}|{_UNQUOTED_VALUE_PATTERN}", f'"{_TAG}$1$2"'
    )
    # The parser only reaches the untagged sentinel if the array has no trailing content.
    wrapped_json = concat(lit('{"arrays":['), tagged_json, lit(',[{"end":true}]]}'))
    fields_ddl = "".join(f"`{_TAG}{name}` string, " for name in fields)
    schema = f"arrays array<array<struct<{fields_ddl}end boolean>>>, damage string"

    elements = get("_parsed.arrays", 0)
    sentinel = get(get("_parsed.arrays", 1), 0)
    has_only_objects = forall(elements, lambda element: element.isNotNull())
    is_well_formed = col("_parsed.damage").isNull() & sentinel["end"] & has_only_objects
    explode_expr = posexplode(
        when(is_well_formed, elements).otherwise(array(lit(None)))
    )
    parsed_df = df.withColumn(
        "_parsed", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    exploded_df = parsed_df.select(
        *df.columns, explode_expr.alias("_index", "_element")
    )

    element = col("_element")
    tagged_values = {name: element[_TAG + name] for name in fields}
    return exploded_df.select(
        *df.columns,
        when(element.isNull(), 0).otherwise(col("_index") + 1).alias("position"),
        *[
            when(value.startswith(_TAG), substr(value, lit(len(_TAG) + 1))).alias(name)
            for name, value in tagged_values.items()
        ],
    )
