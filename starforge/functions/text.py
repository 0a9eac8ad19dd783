"""Text helpers with the warehouse's comparison rules.

Source systems compare text without regard to case or trailing spaces, so
keys are joined and grouped on ``fold(c) = upper(rtrim(c))`` while the stored
values stay as received.  Trimming removes only the space character U+0020;
tabs and non-breaking spaces are data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c) -> Column:
    """Comparison form of a text key: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c) -> Column:
    """Strip U+0020 spaces from both ends (Spark's trim removes only those)."""
    return F.trim(_col(c))


def is_blank(c) -> Column:
    """NULL, empty, or only spaces."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def is_padded(c, side: str = "both") -> Column:
    """True when the value carries spaces that trimming would remove.

    ``side="both"`` looks at both ends; ``side="leading"`` only at the start,
    which is what a comparison that ignores trailing spaces can see.
    NULL is never padded.
    """
    c = _col(c)
    if side == "both":
        test = c != F.trim(c)
    elif side == "leading":
        test = c != F.ltrim(c)
    else:
        raise ValueError(f"side must be 'both' or 'leading', not {side!r}")
    return F.coalesce(test, F.lit(False))


def strip_prefix(c, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` in any letter case; nothing is trimmed."""
    c = _col(c)
    n = len(prefix)
    return (F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
                   F.substring(c, n + 1, 1 << 30))
            .otherwise(c))


def remove_separator(c, sep: str = "-") -> Column:
    """Delete every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def split_composite_key(c) -> tuple[Column, Column]:
    """Split ``CC-SS-NUMBER`` into the category id ``CC_SS`` and ``NUMBER``.

    The category id is the first five characters with ``-`` turned into
    ``_``; the product number is everything from the seventh character,
    empty for a shorter key.
    """
    c = _col(c)
    category_id = F.translate(F.substring(c, 1, 5), "-", "_")
    number = F.substring(c, 7, 1 << 30)
    return category_id, number
