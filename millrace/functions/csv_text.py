"""Strict parsing of CSV lines stored in a string column.

``from_csv`` tolerates malformed quoting and does not expose a line's field count. Ingestion must
check both to quarantine invalid lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a CSV line and strip enclosing quotes, or return null if its quoting is malformed.

    The delimiter is a comma. A fully quoted field may contain commas and escaped (doubled) quotes;
    any other double quote makes the line invalid. Quotes stay escaped, since numbers and
    timestamps never contain them: apply ``unescape`` to fields that are kept as strings.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))
