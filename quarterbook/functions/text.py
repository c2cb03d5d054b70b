"""Trimming and cleaning of text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
)

ColumnOrName = Column | str

# The characters with the Unicode White_Space property. Spark's own trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(text, lit(""))


def cleaned(text: ColumnOrName, max_length: int | None = None) -> Column:
    """Trim the text and truncate it to ``max_length`` if given. Blank values become null."""
    value = null_if_empty(trimmed(text))
    return value if max_length is None else substring(value, 1, max_length)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return empty_if_null(trimmed(text)) == ""


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def registration_key(text: ColumnOrName) -> Column:
    """Build a registration join key: trim, then remove double quotes. Empty keys become null."""
    return null_if_empty(replace(trimmed(text), lit('"')))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, and collapse each run of whitespace to a single space."""
    return regexp_replace(lower(trimmed(text)), r"(?U)\s+", " ")


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the text."""
    # Each match consumes one whole character, so none starts inside a surrogate pair.
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
