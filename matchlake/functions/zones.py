"""Serialize arrays of zone names to the JSON strings stored in the serving tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that need no JSON escaping: printable ASCII except the double quote and the backslash.
_UNESCAPED_CHAR_PATTERN = r"[ !#-\[\]-~]"

# `piece` is a run of characters that need no escaping, or one that does. Seven of the latter have short JSON escapes.
_JSON_ESCAPE_SQL = r"""CASE
    WHEN ascii(piece) IN (34, 92) THEN '\\' || piece
    WHEN ascii(piece) BETWEEN 32 AND 126 THEN piece
    WHEN ascii(piece) IN (8, 9, 10, 12, 13) THEN '\\' || translate(piece, '\b\t\n\u000C\r', 'btnfr')
    ELSE regexp_replace(lower(hex(encode(piece, 'UTF-16BE'))), '(....)', r'\\u$1')
END"""


def zone_json(path: str) -> Column:
    r"""Serialize an array of names to ASCII-only JSON such as `["a", null, "\u00e9"]`. Null and empty arrays give null.

    `to_json` is unsuitable because it omits the space after each comma and does not escape non-ASCII characters.
    """
    tokens_sql = f"regexp_extract_all(entry, r'(?s){_UNESCAPED_CHAR_PATTERN}+|.', 0)"
    quoted_sql = f"""CASE
        WHEN entry IS NULL THEN 'null'
        WHEN entry RLIKE r'^{_UNESCAPED_CHAR_PATTERN}*\\z' THEN '"' || entry || '"'
        ELSE '"' || array_join(transform({tokens_sql}, piece -> {_JSON_ESCAPE_SQL}), '') || '"'
    END"""
    joined_entries = F.array_join(
        F.expr(f"transform({path}, entry -> {quoted_sql})"), ", "
    )
    return F.when(F.size(path) > 0, F.concat(F.lit("["), joined_entries, F.lit("]")))
