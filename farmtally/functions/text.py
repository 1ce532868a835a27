"""Column expressions for comparing names and for parsing and quoting CSV fields."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking, so long fields take linear time.
_FIELD_AND_COMMA = r'\G([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, so accented letters stay distinct."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line contains an odd number of double quotes."""
    return (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    ) % 2 == 1


def split_fields(line: Column) -> Column:
    """Split a CSV line on unquoted commas, preserving each field's quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def unquote(field: Column) -> Column:
    """Strip a quoted CSV field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote(text: Column) -> Column:
    """Format text as a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
