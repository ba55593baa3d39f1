"""String cleaning expressions for catalogue columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that collapse to a single space in names: space, tab, newline,
# carriage return, form feed and vertical tab. The no-break space is kept.
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_label(path, sep: str = "/") -> Column:
    """Text before the first ``sep``, or the whole value when there is none."""
    return F.substring_index(_col(path), sep, 1)


def strip_one_space(c) -> Column:
    """Remove at most one U+0020 space from each end of the text."""
    c = _col(c)
    lead = F.when(c.startswith(" "), F.substring(c, 2, 2147483647)).otherwise(c)
    return F.when(lead.endswith(" "), lead.substr(F.lit(1), F.length(lead) - 1)).otherwise(lead)


def first_list_item(c) -> Column:
    """First element of a list written as text, like ``['portrait', 'marina']``.

    Deletes every ``[``, ``]`` and apostrophe, keeps the text before the first
    comma, then strips one space from each end. ``[]`` gives ``''``; NULL stays NULL.
    """
    cleaned = F.translate(_col(c), "[]'", "")
    return strip_one_space(F.substring_index(cleaned, ",", 1))


def normalize_whitespace(c) -> Column:
    """Trim U+0020 spaces at both ends, then collapse whitespace runs to one space.

    Only spaces are trimmed, so a leading tab becomes a leading space.
    """
    return F.regexp_replace(F.trim(_col(c)), WHITESPACE_RUN, " ")
