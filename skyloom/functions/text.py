"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space in the Unicode sense when trimming
# callsigns: ASCII tab to carriage return, the four information separators,
# space, next line, no-break space, ogham space mark, the en quad to hair space
# block, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

HEX_ID_PATTERN = r"\A[0-9a-f]{6}\z"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.btrim(text, F.lit(UNICODE_SPACES))


def is_hex_id(text: Column) -> Column:
    """Exactly six lowercase hex digits; a trailing newline fails."""
    return text.rlike(HEX_ID_PATTERN)
