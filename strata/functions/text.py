"""Text expressions: trimming, key matching, code decoding, prefix removal.

Spark's ``trim``, ``ltrim`` and ``rtrim`` remove U+0020 spaces only, which is
the trimming the cleansing rules call for (tabs and carriage returns stay).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MISSING = "n/a"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnOrName) -> Column:
    """Leading and trailing spaces removed; null stays null."""
    return F.trim(_c(c))


def is_padded(c: ColumnOrName) -> Column:
    """True when the value has leading or trailing spaces; null is never padded."""
    c = _c(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def match_key(c: ColumnOrName) -> Column:
    """Join key that ignores case and trailing spaces, as text keys compare in
    the source systems.  Null stays null, so it never matches."""
    return F.upper(F.rtrim(_c(c)))


def normalized_code(c: ColumnOrName) -> Column:
    """A code as it is compared: trimmed and upper-cased."""
    return F.upper(F.trim(_c(c)))


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Map a code to its label by its trimmed, upper-cased value.

    ``mapping`` maps each recognised code (upper case) to its label; null,
    blank and unknown codes give ``default``.
    """
    code = normalized_code(c)
    out = None
    for key, label in mapping.items():
        out = (F.when(code == key, F.lit(label)) if out is None
               else out.when(code == key, F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def standardize(c: ColumnOrName, aliases: Mapping[str, str], missing: str = MISSING) -> Column:
    """Replace recognised aliases by their standard value; blank or null gives
    ``missing``; anything else passes through exactly as given (untrimmed)."""
    c = _c(c)
    code = normalized_code(c)
    out = F.when(c.isNull() | (F.trim(c) == ""), F.lit(missing))
    for alias, value in aliases.items():
        out = out.when(code == alias, F.lit(value))
    return out.otherwise(c)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case; nothing is trimmed."""
    c = _c(c)
    return F.when(F.upper(c).startswith(prefix.upper()),
                  F.substring(c, len(prefix) + 1, 2**31 - 1)).otherwise(c)


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Delete every occurrence of the given characters, then trim spaces."""
    return F.trim(F.translate(_c(c), chars, ""))


def prefer_first(cols: Sequence[ColumnOrName], missing: str = MISSING) -> Column:
    """The first value that is neither null nor ``missing``, else ``missing``."""
    return F.coalesce(*[F.nullif(_c(c), F.lit(missing)) for c in cols], F.lit(missing))


def char_slice(c: ColumnOrName, start: int, length: int | None = None) -> Column:
    """Characters from 1-based ``start``: ``length`` of them, or to the end."""
    return F.substring(_c(c), start, length if length is not None else 2**31 - 1)
