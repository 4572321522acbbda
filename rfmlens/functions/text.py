"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points of the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner characters stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Strip Unicode white space and turn the empty result into null."""
    stripped = strip_unicode(col)
    return F.when(stripped != "", stripped)
