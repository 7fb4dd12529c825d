"""Column expressions for text handling, all built from Spark built-ins.

They keep the exact rules the jobs need: how a line splits into fields or words, how a line's
length is counted, and how numbers are recognised and printed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A time field: an optional sign, then ASCII digits only.
TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"

#: A temperature field after trimming: an optionally signed NaN, Infinity or decimal number
#: (digits with optional point and fraction, or point and digits), an optional exponent and an
#: optional final f, F, d or D.
TEMPERATURE_PATTERN = (
    r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"
)

#: Earliest and latest second that a timestamp can hold (0001-01-01 to 9999-12-31 UTC).
MIN_TIMESTAMP_SECONDS = -62135596800
MAX_TIMESTAMP_SECONDS = 253402300799



def split_dropping_trailing(text: Column | str, separator: str) -> Column:
    """Split at every ``separator`` character, dropping trailing empty pieces.

    Inner and leading empty pieces are kept. A text made only of separators gives no pieces and
    an empty text gives one empty piece: ``"a  b" -> [a, "", b]``, ``" a" -> ["", a]``,
    ``"a b  " -> [a, b]``, ``"" -> [""]``, ``"  " -> []``.
    """
    if len(separator) != 1:
        raise ValueError("separator must be one character")
    col = F.col(text) if isinstance(text, str) else text
    sep = re.escape(separator)
    stripped = F.rtrim(col, F.lit(separator))
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def utf16_length(text: Column | str) -> Column:
    """Number of UTF-16 code units: characters outside the Basic Multilingual Plane count 2."""
    col = F.col(text) if isinstance(text, str) else text
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def trim_control(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, line breaks...)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, F.lit("^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"), F.lit(""))


def parse_long(field: Column) -> Column:
    """The field as a 64-bit integer when it is an optional sign and digits only, else null."""
    return F.when(field.rlike(TIMESTAMP_PATTERN), field.try_cast("bigint"))


def parse_temperature(field: Column) -> Column:
    """The nearest double to a trimmed decimal, NaN or Infinity field, else null."""
    trimmed = trim_control(field)
    return F.when(trimmed.rlike(TEMPERATURE_PATTERN), trimmed.try_cast("double"))


def seconds_to_timestamp(seconds: Column) -> Column:
    """The instant ``seconds`` after the epoch, or null outside the timestamp range."""
    return F.when(
        seconds.between(MIN_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS),
        F.timestamp_seconds(seconds),
    )


def double_text(value: Column) -> Column:
    """A double as text: shortest form with a digit after the point, ``1.0E7``, ``NaN``...

    Null prints as ``null``.
    """
    return F.coalesce(value.cast("string"), F.lit("null"))


def reading_text(id_col: Column, ts_col: Column, temperature: Column) -> Column:
    """The export text of a reading: ``SensorReading{id='..', timestamp='..', temperature=..}``."""
    return F.concat(
        F.lit("SensorReading{id='"),
        F.coalesce(id_col, F.lit("null")),
        F.lit("', timestamp='"),
        F.coalesce(ts_col.cast("string"), F.lit("null")),
        F.lit("', temperature="),
        double_text(temperature),
        F.lit("}"),
    )


# Valid UTF-8 sequences of two, three and four bytes, by the values that the second byte may have.
_TWO = r"[\xC2-\xDF][\x80-\xBF]"
_THREE = r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
_FOUR = r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
#: A byte beyond ASCII that begins no valid sequence and belongs to none that began before it.
_INVALID_BYTE = (
    rf"(?!{_TWO}|{_THREE}|{_FOUR})[\x80-\xFF]"
    rf"(?<!(?={_TWO}|{_THREE}|{_FOUR})[\xC2-\xF4][\x80-\xBF])"
    rf"(?<!(?={_THREE}|{_FOUR})[\xE0-\xF4][\x80-\xBF]{{2}})"
    rf"(?<!(?={_FOUR})[\xF0-\xF4][\x80-\xBF]{{3}})"
)


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8, with each invalid byte replaced by U+FFFD; null stays null.

    Only invalid data takes the longer way, as one character for each byte.
    """
    marked = F.regexp_replace(F.decode(data, "ISO-8859-1"), _INVALID_BYTE, "\u00ef\u00bf\u00bd")
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(marked, "ISO-8859-1").cast("string"))
