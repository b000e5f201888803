"""Split and join the fields of one CSV record.

Spark's CSV reader silently repairs malformed quotes and drops extra fields. Ingestion has to
report both, so records are split with string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching time linear and stack depth constant on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def split_fields(line_col: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A field that starts with a quote must end with one, and escapes inner quotes by doubling them. Any
    other field is literal. Lines without a quote, the common case, skip the regular expressions.
    """
    return F.expr(rf"""
        CASE
          WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
          WHEN {line_col} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN transform(
            regexp_extract_all({line_col} || ',', r'({_FIELD_PATTERN}),'),
            f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f))
        END
        """)


def get_field_by_name(fields_col: str, header_col: str, name: str) -> Column:
    """Return the field for the first header entry matching ``name``, or null if it is empty or absent."""
    return F.expr(
        f"nullif(get({fields_col}, int(array_position({header_col}, '{name}')) - 1), '')"
    )
