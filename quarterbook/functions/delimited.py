"""Column expressions for decoding delimited text and splitting it into records and fields.

Spark's CSV reader requires a single encoding, separator and column order per scan. Here these can
vary by row, so files with mixed formats can be read in a single pass.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    decode,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    try_element_at,
    when,
)

from quarterbook.functions.text import ColumnOrName, as_column, empty_if_null

# A quote opens a quoted field only as its first character; elsewhere it is a literal. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_IN_TEXT = rf"(?:{_QUOTED})?+(?:[^SEP\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD_IN_TEXT}(?:SEP{_FIELD_IN_TEXT})*+"
_FIELD_IN_RECORD = rf"((?:{_QUOTED})?+[^SEP]*+)SEP"


def decode_text(content: ColumnOrName, is_utf8: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 if ``is_utf8`` is true, else as Latin-1, which accepts any byte."""
    return when(as_column(is_utf8), as_column(content).cast("string")).otherwise(
        decode(content, "ISO-8859-1")
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark (BOM), if present."""
    return substr(text, when(text.startswith("\ufeff"), 2).otherwise(1))


def extract_first_line(content: ColumnOrName) -> Column:
    """Return the bytes before the first line feed, searching bytewise regardless of encoding."""
    return substring_index(as_column(content).cast("string"), "\n", 1).cast("binary")


def decode_header(first_line: ColumnOrName, is_utf8: ColumnOrName) -> Column:
    """Decode a file's first line, stripping the BOM and trailing carriage return."""
    return regexp_replace(
        strip_byte_order_mark(decode_text(first_line, is_utf8)), r"\r\z", ""
    )


def _pattern_for_separator(template: str, separator: Column) -> Column:
    return when(separator == ";", template.replace("SEP", ";")).otherwise(
        template.replace("SEP", ",")
    )


def split_records(text: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split ``;`` or ``,`` delimited text into records, dropping line endings and empty lines."""
    return regexp_extract_all(
        text, _pattern_for_separator(_RECORD, as_column(separator)), 0
    )


def split_fields(record: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    record = as_column(record)
    separator = as_column(separator)
    return when(
        record.contains('"'),
        regexp_extract_all(
            concat(record, separator),
            _pattern_for_separator(_FIELD_IN_RECORD, separator),
            1,
        ),
    ).otherwise(split(record, separator))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = regexp_replace(field, r'^"((?:[^"]++|"")*+)"', "$1")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def field_at(fields: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the unquoted field at a 1-based position; null for a null or out-of-range position."""
    return unquoted(try_element_at(fields, position))


def format_record(*values: ColumnOrName, separator: str = ";") -> Column:
    """Serialize values as a delimited record, with minimal quoting and nulls as empty fields."""

    def format_field(value: ColumnOrName) -> Column:
        text = empty_if_null(as_column(value).cast("string"))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(f'[{separator}"\r\n]'), quoted).otherwise(text)

    return concat_ws(separator, *map(format_field, values))
