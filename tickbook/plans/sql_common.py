"""SQL fragments shared by the reference queries (DuckDB dialect)."""

from tickbook.functions.text import UNICODE_SPACE_CLASS

# Trim Unicode white space at both ends and upper-case; '' becomes NULL.
NORM_SYMBOL = ("NULLIF(upper(regexp_replace({col}, '^" + UNICODE_SPACE_CLASS + "+|" + UNICODE_SPACE_CLASS
               + "+$', '', 'g')), '')")


def norm(col: str) -> str:
    return NORM_SYMBOL.replace("{col}", col)


LATEST_QUOTES_CTE = f"""
latest_q AS (
  SELECT symbol, quote_id, ts, name, price FROM (
    SELECT {norm('symbol')} AS symbol, quote_id, ts, name, price,
           row_number() OVER (PARTITION BY {norm('symbol')} ORDER BY ts DESC, quote_id DESC) AS rn
    FROM quotes WHERE price IS NOT NULL AND {norm('symbol')} IS NOT NULL) WHERE rn = 1)"""
