"""Name expressions and column-name rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Parquet and Delta reject in column names; each becomes "_".
_UNSAFE_NAME_CHARS = re.compile(r"[ ,;{}()\n\t=]")


def sanitize_name(name: str) -> str:
    """Replace space, comma, semicolon, braces, parentheses, newline, tab and '='
    with '_', keeping case and every other character."""
    return _UNSAFE_NAME_CHARS.sub("_", name)


def full_name(first="first", last="last") -> Column:
    """First and last name joined by one space, skipping NULLs; two NULLs give ''."""
    return F.concat_ws(" ", F.col(first) if isinstance(first, str) else first,
                       F.col(last) if isinstance(last, str) else last)
