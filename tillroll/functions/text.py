"""Text helpers: white-space trimming and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII space and controls
# (tab, line feed, vertical tab, form feed, carriage return, the four
# information separators), next line, no-break space, ogham space mark,
# the Unicode spaces en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column | str) -> Column:
    """Remove white space from both ends of a text value, keeping case and inner spaces.

    Trimming with a set of Unicode characters is comparatively slow, and most
    values have nothing to trim. Those that begin and end with a visible ASCII
    character are left as they are. The check is a plain range, as a list of all
    white space makes the code of a cleaning stage too long for the JVM to compile.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    visible = F.ascii(c).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126)
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def strip_name(name: str) -> str:
    """The same trim for column names, which live on the driver as metadata."""
    return name.strip(WHITESPACE)


def product_label(stock_code: Column | str, description: Column | str, width: int = 20) -> Column:
    """Chart label: stock code, ' - ', then the first `width` characters of the description."""
    code = F.col(stock_code) if isinstance(stock_code, str) else stock_code
    desc = F.col(description) if isinstance(description, str) else description
    return F.concat(code, F.lit(" - "), F.substring(F.coalesce(desc, F.lit("")), 1, width))
