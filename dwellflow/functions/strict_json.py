"""Strict JSON Lines parsing with Spark's built-in functions.

Nearly all log lines are *simple*: a single flat object of basic strings and integers. These are detected
with a regex and their fields extracted with string functions, which is cheaper than parsing JSON.

All other lines fall back to ``from_json``. By default it ignores trailing content after the first value,
coerces numbers and objects to strings, and keeps the earlier value of a duplicate key when the later one
has the wrong type. Two preprocessing steps fix this without leaving the JVM:

* a space is inserted after every quote, so only real strings, including keys, have a space prefix;
* the line is wrapped in an array and followed by a sentinel, which is the second element only if the
  line contained exactly one value. Input cannot spoof the sentinel, because its key has no space prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Integers of up to 18 digits always fit in 64 bits. Simple strings contain no quotes, commas, braces, spaces or escapes.
_SIMPLE_FIELD_PATTERN = r'"\w+": ?(?:"[\w:.-]*"|-?[1-9]\d{0,17}|0|true|false|null)'
_SIMPLE_LINE_PATTERN = (
    rf"^\{{{_SIMPLE_FIELD_PATTERN}(?:, ?{_SIMPLE_FIELD_PATTERN})*+\}}\r?\z"
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_json_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column, adding ``is_object`` and one column per field of ``schema``.

    Fields must be strings or 64-bit integers. Missing, null or mistyped fields are null, as are all
    fields of a line that is not exactly one JSON object. For duplicate keys, the last value is used.
    """
    for field in schema:
        if field.dataType not in (StringType(), LongType()):
            raise TypeError(
                f"{field.name} must be a string or a bigint, not {field.dataType}"
            )
    line = F.col("line")
    prefixed_json = F.col("_marked")
    fields_ddl = ", ".join(f"` {name}` string" for name in schema.names)
    json_object = _get_single_object(prefixed_json)
    simple_row = F.struct(
        F.lit(True).alias("is_object"),
        *(
            _parse_simple_field(F.col(f"_plain_{field.name}"), field).alias(field.name)
            for field in schema
        ),
    )
    parsed_row = F.struct(
        json_object.isNotNull().alias("is_object"),
        *(
            _parse_prefixed_field(json_object, field).alias(field.name)
            for field in schema
        ),
    )
    parsed = F.when(
        ~line.rlike(_SIMPLE_LINE_PATTERN),
        _parse_prefixed_json(line, f"struct<{fields_ddl}, end string>"),
    )
    raw_values = {
        f"_plain_{name}": _extract_raw_value(line, name) for name in schema.names
    }
    # The generator blocks predicate pushdown, so downstream filters cannot trigger a second parse.
    row = F.inline(
        F.array(F.when(prefixed_json.isNull(), simple_row).otherwise(parsed_row))
    )
    return lines_df.withColumns({"_marked": parsed, **raw_values}).select(
        *lines_df.columns, row
    )


def normalize_line_shape(line: Column) -> Column:
    """Normalize a line's values while preserving its keys and types, so most log lines become identical.

    In simple lines, strings are emptied and integers truncated to one digit. Other lines are unchanged.
    """
    normalized = F.regexp_replace(
        line, r'("\w+": ?)(?:(")[^"]*(")|-?(\d)\d*)', "$1$2$3$4"
    )
    return F.when(line.rlike(_SIMPLE_LINE_PATTERN), normalized).otherwise(line)


def explode_field_types(lines_df: DataFrame) -> DataFrame:
    """Explode each ``line`` that is a single JSON object into one row per top-level field.

    ``member`` is the field name and ``kind`` its JSON type. For duplicate keys, the last value is used.
    """
    fields = F.col("_members")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        later_keys = F.slice(F.map_keys(fields), index + 2, F.size(fields))
        return ~F.array_contains(later_keys, entry["key"])

    field_types = F.transform(
        F.filter(F.map_entries(fields), is_last_occurrence), _field_name_and_type
    )
    return (
        lines_df.withColumn(
            "line", _parse_prefixed_json(F.col("line"), "map<string, string>")
        )
        .withColumn("_members", _get_single_object(F.col("line")))
        .select("*", F.inline(field_types))
        .drop("line", "_members")
    )


def _extract_raw_value(line: Column, name: str) -> Column:
    """Extract the last raw value of key ``name`` from a simple line. If absent, the result starts with a brace."""
    after_key = F.substring_index(line, f'"{name}":', -1)
    return F.ltrim(F.substring_index(F.substring_index(after_key, ",", 1), "}", 1))


def _parse_simple_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == LongType():
        # Only numbers sort between "-" and ":". Checking first avoids an exception per line from failed casts.
        return F.when(raw_value.between("-", ":"), raw_value.try_cast("long"))
    return F.when(
        raw_value.startswith('"'),
        F.substr(raw_value, F.lit(2), F.octet_length(raw_value) - 2),
    )


def _parse_prefixed_json(line: Column, object_type: str) -> Column:
    # Rewrite escaped backslashes and quotes as Unicode escapes first, so only delimiting quotes remain.
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        line = F.replace(line, F.lit(old), F.lit(new))
    wrapped = F.concat(F.lit('{"values":['), line, F.lit(',{"end":""}]}'))
    return F.from_json(
        wrapped, f"values array<{object_type}>, _error string", _STRICT_OPTIONS
    )


def _get_single_object(parsed: Column) -> Column:
    has_sentinel = F.get(parsed["values"], 1)["end"].isNotNull()
    return F.when(parsed["_error"].isNull() & has_sentinel, F.get(parsed["values"], 0))


def _strip_prefix(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _parse_prefixed_field(json_object: Column, field: StructField) -> Column:
    raw_value = json_object[f" {field.name}"]
    if field.dataType == LongType():
        return F.when(~raw_value.startswith(" "), raw_value.try_cast("long"))
    return F.when(raw_value.startswith(" "), _strip_prefix(raw_value))


def _field_name_and_type(entry: Column) -> Column:
    raw_value = entry["value"]
    json_type = (
        F.when(raw_value.isNull(), "null")
        .when(raw_value.startswith(" "), "string")
        .when(raw_value.startswith("{"), "object")
        .when(raw_value.startswith("["), "array")
        .when(raw_value.isin("true", "false"), "boolean")
        .when(raw_value.try_cast("long").isNotNull(), "integer")
        .otherwise("number")
    )
    return F.struct(
        _strip_prefix(entry["key"]).alias("member"), json_type.alias("kind")
    )
