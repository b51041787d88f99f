"""Parse CSV text into records and fields.

Spark's CSV reader drops empty lines and reports neither a record's position nor its field
count. The shop's validation messages need all three.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    when,
)

# Only a leading quote opens a quoted field. An unclosed quote is literal text, as is a lone CR.
# Possessive quantifiers avoid backtracking and stack growth regardless of file size.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_records(content: Column | str) -> Column:
    """Split file content into records, including empty ones. A trailing newline does not add a record."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes. An empty record has no fields."""
    terminated = when(length(record) > 0, concat(record, lit(","))).otherwise("")
    return regexp_extract_all(terminated, lit(rf"\G({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled ones. Text after the closing quote is preserved."""
    quoted = regexp_extract(field, rf"\A{_QUOTED}", 0)
    inner = replace(substr(quoted, lit(2), length(quoted) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(inner, substr(field, length(quoted) + 1))
    ).otherwise(field)
