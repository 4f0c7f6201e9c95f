"""The wire format of a telemetry message and expressions that read it.

A message is a flat JSON object whose values are normally quoted strings.
Decoding is done with Spark's JSON reader (``from_json``) so it stays in
the JVM and inside whole-stage code generation around it; no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven wire fields, in the order the producer writes them, and the
# column each one decodes to.
WIRE_FIELDS = (
    ("timestamp", "ts_raw"),
    ("serverId", "server_id"),
    ("cpuCore", "cpu_core"),
    ("memlast", "mem_free"),
    ("disklast", "disk_free"),
    ("location", "location"),
    ("alarmCount", "alarm_count"),
)
WIRE_NAMES = tuple(name for name, _ in WIRE_FIELDS)

# Every field is read as text: a string value comes back unchanged, a bare
# number or boolean as written, null and absent fields as NULL.  Reading a
# number field straight into a numeric type would turn "4" into NULL.
WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in WIRE_NAMES])

# Reader options: field names may be bare as well as quoted; single quotes,
# NaN and Infinity are not JSON and are rejected.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# The three reasons a message can be rejected, in the order they are tested.
MALFORMED_JSON = "malformed_json"
MISSING_COUNT = "missing_count"
INVALID_COUNT = "invalid_count"
ACCEPTED = "accepted"

# A count is an optional sign followed by ASCII digits and nothing else
# (\z, unlike $, does not accept a trailing newline).
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text, or NULL when NULL or not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


# A bare number that the JSON reader would write anew: one with a fraction, an exponent or a minus zero.
_ODD_NUMBER = r'[:\s]-?[0-9]+[.eE]|[:\s]-0'
# What may stand before a bare number (texts, names, signs), then the number itself.  Matches follow
# each other without gaps, so nothing inside a text is ever taken for a number.
_NEXT_NUMBER = (r'\G((?:"(?:[^"\\]++|\\.)*+"|[A-Za-z_$][0-9A-Za-z_$]*+|[^"0-9A-Za-z_$\-]++)*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)(?![0-9A-Za-z_.+\-])')


def with_quoted_numbers(text: Column) -> Column:
    """``text`` with its bare numbers in quotes where the JSON reader would not keep them as written.

    The reader turns 1.10 into 1.1 and 1e2 into 100.0 even when a field is read
    as text.  An invalid number stays bare, so the text stays malformed.
    """
    return F.when(text.rlike(_ODD_NUMBER), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)


def wrapped_array(text: Column, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """``text`` parsed as the only element of a JSON array.

    ``from_json`` stops after the first value and ignores whatever follows,
    so the text is parsed wrapped in brackets: trailing text then makes the
    array invalid, and several objects make it longer than one.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)


def single_object_of(as_array: Column, text: Column, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """The fields of ``text`` when it is exactly one JSON object, else NULL.

    ``as_array`` is :func:`wrapped_array` of the same text.  The one gap of
    that wrapping, a stray ``]`` right after the object, is closed by also
    parsing the text as the value of a one-field object; that second parse
    only runs for the rare texts that contain a ``]``.
    """
    first = F.element_at(as_array, 1)
    as_member = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        T.StructType([T.StructField("v", schema)]),
        JSON_OPTIONS,
    ).getField("v")
    no_stray_bracket = (F.instr(text, "]") == 0) | as_member.isNotNull()
    return F.when(
        as_array.isNotNull() & (F.size(as_array) == 1) & first.isNotNull() & no_stray_bracket,
        first,
    )


def single_object(text: Column, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """The fields of ``text`` when it is exactly one JSON object, else NULL."""
    return single_object_of(wrapped_array(text, schema), text, schema)


def count_value(count_text: Column) -> Column:
    """The 64-bit value of a valid count text, else NULL."""
    return F.when(count_text.rlike(COUNT_PATTERN), count_text.try_cast("bigint"))


def outcome(fields: Column) -> Column:
    """``accepted`` or the first rejection reason for a parsed message."""
    count_text = fields.getField("alarmCount")
    return (
        F.when(fields.isNull(), F.lit(MALFORMED_JSON))
        .when(count_text.isNull(), F.lit(MISSING_COUNT))
        .when(count_value(count_text).isNull(), F.lit(INVALID_COUNT))
        .otherwise(F.lit(ACCEPTED))
    )
