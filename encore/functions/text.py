"""Text rules used by the reports: states, platforms, byte widths, match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(c: str | Column) -> Column:
    """Length of a string in UTF-8 bytes (six 'é' take 12)."""
    return F.octet_length(_col(c))


def state_of(location: str | Column) -> Column:
    """Text after the last ', ' of a 'City, ST' location; NULL when absent."""
    loc = _col(location)
    # substring_index with a negative count keeps what follows the last delimiter.
    return F.when(F.instr(loc, ", ") > 0, F.substring_index(loc, ", ", -1))


# Device platforms, tested in this order against the browser user agent.
PLATFORM_MARKERS = (
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("Macintosh", "Mac"),
    ("Windows", "Windows"),
    ("Linux", "Linux"),
)


def platform_of(user_agent: str | Column) -> Column:
    """First platform whose marker the user agent contains (case-sensitive)."""
    ua = _col(user_agent)
    expr = F.when(ua.isNull(), F.lit(None).cast("string"))
    for marker, name in PLATFORM_MARKERS:
        expr = expr.when(ua.contains(marker), F.lit(name))
    return expr.otherwise(F.lit("other"))


def fold_key(c: str | Column) -> Column:
    """Relaxed match key: outer spaces (U+0020) removed, then lower-cased."""
    return F.lower(F.btrim(_col(c), F.lit(" ")))


def is_listener(user_id: str | Column) -> Column:
    """An identified listener has a user_id that is neither NULL nor empty."""
    u = _col(user_id)
    return u.isNotNull() & (u != "")
