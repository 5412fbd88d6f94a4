"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8; each invalid byte sequence becomes U+FFFD.

    ``make_valid_utf8`` replaces maximal invalid subsequences, the same rule
    as Python's ``bytes.decode("utf-8", "replace")``. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def space_tokens(col: Column | str) -> Column:
    """Split text at single U+0020 spaces the way ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing empty tokens are
    dropped; an empty line gives one empty token and a line of only spaces
    gives none. Tabs, no-break spaces and carriage returns stay inside tokens
    (``rtrim`` removes only U+0020).
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def json_name(col: Column | str) -> Column:
    """A string as a quoted, escaped JSON string literal (``"a\\"b"``)."""
    c = F.col(col) if isinstance(col, str) else col
    encoded = F.to_json(F.array(c))
    return F.substring(encoded, F.lit(2), F.length(encoded) - 2)
