"""Column expressions for parsing CSV text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive to avoid backtracking and deep recursion while matching.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:(?<![^,\n]){_QUOTED_FIELD}|[^"\r\n]++|\r(?!\n)|")++'
_FIELD_AND_COMMA = rf"((?:{_QUOTED_FIELD})?+[^,]*+),"
_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_PLAIN_RECORD = r"\A[0-9.,+-]*+\z"
_QUOTE_AT_FIELD_EDGE = r'(?<![^,"])"|"(?![^,"\r])'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return F.regexp_replace(text, _BYTE_ORDER_MARK, "")


def split_records(text: Column) -> Column:
    """Split text into non-empty records on LF or CRLF outside quoted fields."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    unquoted_fields = F.transform(raw_fields, unquote_field)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def count_quotes(line: Column) -> Column:
    """Count the quotes in a line that could open or close a field, ignoring mid-word quotes."""
    return F.regexp_count(line, F.lit(_QUOTE_AT_FIELD_EDGE))


def is_number(field: Column) -> Column:
    """Check whether a field is a decimal number, with optional sign, exponent and space padding."""
    return field.rlike(_NUMBER)


def is_plain_numeric_record(record: Column) -> Column:
    """Check whether a record has only characters where Spark's cast matches :func:`is_number`."""
    return record.rlike(_PLAIN_RECORD)
