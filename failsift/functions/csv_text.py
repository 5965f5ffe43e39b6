"""Column expressions that parse the CSV dialect used by exports and reports.

Exports require per-file schemas, distinguishing records with too many fields from those with too
few, and detecting unterminated quoted fields. Spark's CSV reader supports none of these.

Records are terminated by LF or CRLF, and fields are comma-delimited. A field that starts with a
double quote may contain commas, line breaks and escaped (doubled) quotes. Other quotes and all
backslashes are literal. Repeated groups use possessive quantifiers, so the patterns run in linear
time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Values parsed as null when they match an entire cell; same as the pandas.read_csv defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
# A quote opens a quoted field only at the start of the field; elsewhere it is literal.
_FROM_QUOTE = rf'(?<![^,\n]){_QUOTED}|(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]+|{_FROM_QUOTE}|\r(?!\n))*+'
_LINE_END = r"(?:\r?\n|\z)"
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+"
_BLANK_END = r"[ \t]*+\z"
_NEXT_RECORD = rf"\G{_BLANK_LINES}(?!{_BLANK_END})({_RECORD}){_LINE_END}"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_blank_lines(text: Column) -> Column:
    """Check whether the text is empty or contains only lines of spaces and tabs."""
    return text.rlike(rf"\A{_BLANK_LINES}{_BLANK_END}")


def ends_inside_quotes(text: Column) -> Column:
    """Check for an unterminated quoted field. ``text`` must start at a record boundary."""
    return ~text.rlike(rf'\A(?:[^"]+|{_FROM_QUOTE})*+\z')


def rest_of_record(text: Column) -> Column:
    """Return the text up to the next record boundary, or all of it if there is none.

    ``text`` must start inside a quoted field.
    """
    return regexp_extract(
        text, rf'(?s)\A(?:{_INSIDE_QUOTES}"{_RECORD}{_LINE_END}|.*)', 0
    )


def first_record(text: Column) -> Column:
    """Extract the first record, without its line terminator."""
    return regexp_extract(text, _NEXT_RECORD, 1)


def split_records(text: Column) -> Column:
    """Split the text into records, dropping line terminators and blank lines."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes so callers ``unquote`` only what they need."""
    pattern = lit(rf"\G((?:{_QUOTED})?+[^,]*),")
    quote_aware_split = regexp_extract_all(concat(record, lit(",")), pattern, 1)
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes, if the field is quoted."""
    stripped = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    unescaped = replace(stripped, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def null_if_token(cell: Column) -> Column:
    """Replace values listed in ``NULL_TOKENS`` with null."""
    return when(~cell.isin(*NULL_TOKENS), cell)
