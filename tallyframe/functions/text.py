"""Column expressions for the text work of the counting jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside the JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what Java's String.trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# One field and the comma that ends it. A field is a run of quoted segments and
# unquoted characters; the possessive quantifiers scan forward once, so a field
# of many thousand characters costs no backtracking. Applied to a line with an
# even number of quotes and a comma appended, it splits at every comma that has
# an even number of quotes before it.
FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++)*+),'

# Time stamps of the report export, e.g. 08/25/2015 08:00:00 PM.
REPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def trim_chars(col: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; U+00A0 and inner spaces stay."""
    return F.btrim(_col(col), F.lit(CONTROL_AND_SPACE))


def quote_count(col: Column | str) -> Column:
    """Number of double-quote characters in the text."""
    c = _col(col)
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def _split_even(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def split_verbatim(line: Column | str) -> Column:
    """Split at each comma followed by an even number of quotes up to the end.

    This is the counting service's lookahead rule, fields untouched.
    On a line with an odd number of quotes the separators are the commas with
    an odd number of quotes before them, so one quote is put in front to make
    the forward scan see even parity, and removed again from the first field.
    """
    c = _col(line)
    odd = (quote_count(c) % 2) == 1
    raw = _split_even(F.when(odd, F.concat(F.lit('"'), c)).otherwise(c))
    return F.when(
        odd,
        F.transform(raw, lambda x, i: F.when(i == 0, F.substring(x, 2, 2147483647)).otherwise(x)),
    ).otherwise(raw)


# One field of ordinary CSV and the comma before it. A quote opens a field only
# at its start, after white space; what is never closed runs to the end.
STANDARD_PATTERN = r',([\x00-\x20]*+"(?:[^"]++|"")*+(?:"[^,]*+)?+|[^,]*+)'


def split_standard(line: Column | str) -> Column:
    """Split at commas outside quotes, as ordinary CSV does.

    A quote inside an unquoted field is text. An opening quote that is never
    closed takes the rest of the line. Fields keep their quotes;
    ``decode_field`` removes them.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(STANDARD_PATTERN), 1)


def first_standard(line: Column | str) -> Column:
    """First field of ``split_standard``, found by scanning only that field."""
    return F.regexp_extract(F.concat(F.lit(","), _col(line)), f"^{STANDARD_PATTERN}", 1)


FIRST_FIELD_PATTERN = f"^{FIELD_PATTERN}"


def first_verbatim(line: Column | str) -> Column:
    """First field of ``split_verbatim``, found by scanning only that field."""
    c = _col(line)
    odd = (quote_count(c) % 2) == 1
    text = F.concat(F.when(odd, F.concat(F.lit('"'), c)).otherwise(c), F.lit(","))
    first = F.regexp_extract(text, FIRST_FIELD_PATTERN, 1)
    return F.when(odd, F.substring(first, 2, 2147483647)).otherwise(first)


_SPACE = r"[\x00-\x20]"


def _plain(value: str) -> bool:
    return value == value.strip("".join(chr(c) for c in range(0x21))) and '"' not in value and "," not in value


def first_value_is(line: Column | str, value: str) -> Column:
    """Whether the first value of the standard reading equals ``value``.

    For a trimmed ``value`` without quotes or commas this is one anchored
    regular expression that stops after the first field: the field is the
    value, or the value inside quotes (closed, or left open to the end of the
    line), with only spaces and controls around it. Otherwise it decodes the
    first field.
    """
    c = _col(line)
    if not _plain(value):
        return decode_field(first_standard(c)) == F.lit(value)
    v = re.escape(value)
    pattern = f'^{_SPACE}*(?:{v}{_SPACE}*(?:,|\\z)|"{_SPACE}*{v}{_SPACE}*(?:"{_SPACE}*(?:,|\\z)|\\z))'
    return c.rlike(pattern)


def first_field_is(line: Column | str, value: str) -> Column:
    """Whether the trimmed first field of the verbatim reading equals ``value``.

    For a trimmed ``value`` without quotes or commas the field can only be
    the value with spaces around it, ended by a comma that separates (the
    line then holds an even number of quotes) or by the end of the line; the
    quote count is taken only for lines whose start matches.
    """
    c = _col(line)
    if not _plain(value):
        return trim_chars(first_verbatim(c)) == F.lit(value)
    start = c.rlike(f"^{_SPACE}*{re.escape(value)}{_SPACE}*(?:,|\\z)")
    return F.when(start, (quote_count(c) % 2) == 0).otherwise(F.lit(False))


def decode_field(raw: Column) -> Column:
    """Ordinary CSV decoding of one raw field, then trimming.

    White space around a quoted value is ignored, the outer quotes go (also an
    opening one that is never closed) and a doubled quote inside becomes one.
    A field with more text after its closing quote stays as it is. The value
    is trimmed of U+0000..U+0020.
    """
    t = trim_chars(raw)
    body = t.substr(F.lit(2), F.length(t))
    single = F.replace(body, F.lit('""'), F.lit(""))
    closing = F.instr(single, '"')
    value = F.replace(body, F.lit('""'), F.lit('"'))
    return F.when(
        t.startswith('"'),
        F.when(closing == 0, trim_chars(value))
        .when(closing == F.length(single), trim_chars(value.substr(F.lit(1), F.length(value) - 1)))
        .otherwise(t),
    ).otherwise(t)


def parse_report_time(col: Column | str) -> Column:
    """Read ``MM/DD/YYYY hh:mm:ss AM`` as a timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(_col(col), F.lit(REPORT_TIME_FORMAT))



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
