"""Text cleaning expressions.

All run inside the JVM (no Python UDF): ``strip_text`` is a ``trim`` with an explicit character
set, ``capitalize_text`` is a substring pair, ``title_text`` maps letter runs with a
higher-order ``transform``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._cols import as_col

# Every character that counts as white space for Unicode-aware stripping, in code-point order:
# tab, line feed, vertical tab, form feed, carriage return, the four information separators
# U+001C..U+001F, space, next line U+0085, no-break space U+00A0, ogham space mark U+1680,
# the spaces U+2000..U+200A, line separator U+2028, paragraph separator U+2029,
# narrow no-break space U+202F, medium mathematical space U+205F and ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_REST = 1 << 30  # "to the end of the string" for substring


def strip_text(col: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included; null stays null."""
    return F.trim(as_col(col), F.lit(WHITESPACE))


def _capitalize(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, _REST)))


def capitalize_text(col: str | Column) -> Column:
    """First character upper case, all others lower case: ``' sI'`` stays ``' si'``, ``'SI'`` -> ``'Si'``."""
    return _capitalize(as_col(col))


def title_text(col: str | Column) -> Column:
    """Capitalize every run of letters: ``"o'neil-smith"`` -> ``"O'Neil-Smith"``.

    Unlike ``initcap``, which only looks at spaces, a new word starts after any character that
    is not a letter (apostrophe, hyphen, digit, white space).
    """
    c = as_col(col)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), _capitalize(r)).otherwise(r))
    return F.when(c.isNotNull(), F.array_join(titled, ""))
