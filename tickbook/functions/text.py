"""Text and number expressions: symbol clean-up, share-count parsing and the money and percent formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII tab to carriage return, the four information separators,
# space, next line, no-break space, Ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_EDGE_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (what ``str.strip()`` removes)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_symbol(c) -> Column:
    """Trim Unicode white space and upper-case; an empty result becomes NULL. Nothing else is folded."""
    s = F.upper(strip_unicode(c))
    return F.when(s != "", s)


def parse_share_count(c) -> Column:
    """A share count typed as text: one or more ASCII digits that fit a BIGINT, else NULL.

    Signs, decimal points, spaces, exponents and non-ASCII digits are all rejected; leading zeros are allowed.
    """
    text = _col(c)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def money_units(c) -> Column:
    """Money as an exact count of ten-thousandths (BIGINT), for arithmetic outside Spark."""
    return (_col(c) * F.lit(10000)).cast("bigint")


def usd_text(c) -> Column:
    """'$' then the value rounded half away from zero to cents, comma-grouped, sign after the '$': '$-1,234.50'.

    The value must be exact (DECIMAL) so the rounding is exact.
    """
    v = _col(c)
    return F.when(v.isNotNull(), F.concat(F.lit("$"), F.format_number(F.round(v, 2), 2)))


def signed_percent_text(c) -> Column:
    """'+1.25%' / '-0.40%' / '+0.00%': explicit sign, two decimals, no grouping."""
    v = _col(c)
    digits = F.regexp_replace(F.format_number(F.abs(v), 2), ",", "")
    return F.when(v.isNotNull(), F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("-")), digits, F.lit("%")))


def percent_text(c) -> Column:
    """A probability as a percentage with two decimals: 0.6234 -> '62.34%'."""
    v = _col(c) * F.lit(100.0)
    digits = F.regexp_replace(F.format_number(F.abs(v), 2), ",", "")
    return F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), digits, F.lit("%"))
