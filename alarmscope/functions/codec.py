"""Text encodings of a telemetry record: wire JSON, TSV and CSV quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that JSON writes with a short escape; every other one
# below U+0020 is written as a \u escape.
_SHORT_ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
_OTHER_CONTROLS = tuple(chr(c) for c in range(0x20) if chr(c) not in "\t\n\r")


def json_string(value: Column) -> Column:
    """A text value as a JSON string literal, or the JSON ``null``.

    Quotes and backslashes are escaped, tab, newline and carriage return
    get their short escapes and other control characters a ``\\u00XX``
    escape; slashes and non-ASCII characters are written as they are.
    """
    text = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    for char, escaped in _SHORT_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    rare = text
    for char in _OTHER_CONTROLS:
        rare = F.replace(rare, F.lit(char), F.lit("\\u%04x" % ord(char)))
    text = F.when(text.rlike("[\\x00-\\x1f]"), rare).otherwise(text)
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit("null"))


def json_object(pairs: list[tuple[str, Column]]) -> Column:
    """A JSON object with the given field names, in order, without spaces."""
    parts = [F.lit("{")]
    for i, (name, value) in enumerate(pairs):
        parts.append(F.lit(("," if i else "") + '"' + name + '":'))
        parts.append(json_string(value.cast("string")))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def tsv_field(value: Column) -> Column:
    """One TSV field: empty for NULL; quoted with doubled quotes when the
    text holds a tab, carriage return, newline or double quote."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[\t\r\n"]'), quoted).otherwise(text), F.lit(""))


def tsv_line(values: list[Column]) -> Column:
    """Values joined by single tabs, keeping every position."""
    return F.concat_ws("\t", *[tsv_field(v) for v in values])


# One field as tsv_field writes it: without tabs, line ends and quotes, or in quotes because it has some.
_TSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^\t\r\n"]*+)'


def tsv_fields(line: Column, size: int) -> Column:
    """The ``size`` values of a line that :func:`tsv_line` wrote, empty ones NULL; NULL if it is no such line."""
    lead = F.concat(F.lit("\t"), line)  # so that every field has a tab before it
    found = F.regexp_extract_all(lead, F.lit(rf"\G\t({_TSV_FIELD})"), F.lit(1))
    values = F.transform(found, lambda v: F.when(v != "", unquote_csv(v)))
    return F.when(line.contains("\t") & lead.rlike(rf"^(?:\t{_TSV_FIELD}){{{size}}}\z"), values)


def unquote_csv(text: Column) -> Column:
    """Undo CSV quoting of a whole value.

    A text of at least two characters that starts and ends with a double
    quote loses both, and each pair of adjacent double quotes inside becomes
    one.  Anything else, including a lone quote, is returned unchanged;
    NULL stays NULL.
    """
    inner = F.replace(F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
    wrapped = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    return F.when(wrapped, inner).otherwise(text)
