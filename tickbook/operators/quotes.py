"""Quote operators: the current quote per symbol, bulk payload parsing and the backward as-of price match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions import normalize_symbol
from tickbook.operators.frames import latest_row
from tickbook.sources.schemas import MONEY


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Usable ticks: symbol trimmed and upper-cased (empty dropped), price present (0 is a price)."""
    return (quotes
            .filter(F.col("price").isNotNull())
            .withColumn("symbol", normalize_symbol("symbol"))
            .filter(F.col("symbol").isNotNull()))


def latest_quotes(quotes: DataFrame, symbols=None) -> DataFrame:
    """One row per symbol, or per one of ``symbols``: its newest priced tick, ties broken by the larger ``quote_id``.

    A ``max`` over a struct is a partial aggregate, so a hot symbol is reduced map-side before the shuffle and
    the output has one row per symbol. Arrival order is irrelevant; re-delivered copies are identical.
    """
    ticks = priced_quotes(quotes)
    if symbols is not None:
        ticks = ticks.filter(F.col("symbol").isin(list(symbols)))
    return latest_row(ticks.select("symbol", "quote_id", "ts", "name", "price"),
                      ["symbol"], ["ts", "quote_id"])


def current_prices(quotes: DataFrame) -> DataFrame:
    """``symbol, price`` of the current quote per symbol, the figure holdings are valued at (reads no names)."""
    best = (priced_quotes(quotes.select("symbol", "ts", "quote_id", "price"))
            .groupBy("symbol").agg(F.max(F.struct("ts", "quote_id", "price")).alias("q")))
    return best.select("symbol", "q.price")


# --------------------------------------------------------------------------------------------------------------
# Quote service payloads

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _vget(v: str, path: str, type_: str | None = None) -> F.Column:
    if type_:
        return F.expr(f"try_variant_get({v}, '{path}', '{type_}')")
    return F.expr(f"try_variant_get({v}, '{path}')")


def classify_quote_payloads(payloads: DataFrame) -> DataFrame:
    """Parse every payload once; keep the quote fields and the first reason it gives no quote (NULL if it does).

    A payload gives a quote when its requested symbol is non-empty after trimming and the body is a JSON object
    whose ``chart.result`` is a non-empty array with a ``meta`` object first. ``name`` falls back to the symbol
    and a missing, null or non-numeric price to 0, flagged ``price_missing``. Bodies are parsed once into a
    VARIANT; only the small ``meta`` node is type-inspected, so long intraday arrays cost a parse and nothing more.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last value counts
    body = F.col("body")
    # The parser stops at the end of the first value. In a list, a body with more behind that value loses its checksum.
    listed = F.expr("try_parse_json(concat('[', body, ',', xxhash64(body), ']'))")
    whole = body.rlike(r"^[ \t\n\r]*\{") & (_vget("_listed", "$[1]", "bigint") == F.xxhash64("body"))
    parsed = payloads.withColumn("_listed", listed).select(
        *payloads.columns, normalize_symbol("symbol").alias("_symbol"), F.when(whole, _vget("_listed", "$[0]")).alias("_v"))
    meta = _vget("_v", "$.chart.result[0].meta")
    parts = parsed.select(
        "*",
        _vget("_v", "$.chart.result[0]").isNotNull().alias("_has_first"),
        F.expr("schema_of_variant(try_variant_get(_v, '$.chart.result[0].meta'))").alias("_meta_t"),
        meta.isNotNull().alias("_has_meta"),
        _vget("_v", "$.chart.result[0].meta.shortName").alias("_name_v"),
        _vget("_v", "$.chart.result[0].meta.regularMarketPrice").alias("_price_v"))
    name_is_text = F.expr("schema_of_variant(_name_v)") == "STRING"
    price_t = F.expr("schema_of_variant(_price_v)")
    price_is_number = F.lit(False)
    for t in _NUMBER_TYPES:
        price_is_number = price_is_number | price_t.startswith(t)
    price = F.when(price_is_number, F.expr("try_variant_get(_price_v, '$', 'decimal(18,4)')"))
    reason = (F.when(F.col("_symbol").isNull(), "no_symbol")
              .when(body.isNull() | (body == ""), "no_body")
              .when(F.col("_v").isNull(), "bad_json")
              .when(~F.col("_has_first"), "no_result")
              .when(~F.col("_has_meta") | ~F.coalesce(F.col("_meta_t").startswith("OBJECT"), F.lit(False)),
                    "no_meta"))
    return parts.select(
        "payload_id", "symbol", "ts", "body", reason.alias("reason"),
        F.col("_symbol").alias("quote_symbol"),
        F.when(name_is_text, F.expr("try_variant_get(_name_v, '$', 'string')"))
        .otherwise(F.col("_symbol")).alias("name"),
        F.coalesce(price, F.lit(0).cast(MONEY)).cast(MONEY).alias("price"),
        price.isNull().alias("price_missing"))


def parse_quote_payloads(payloads: DataFrame) -> DataFrame:
    """Quotes from raw quote-service payloads: ``payload_id, symbol, ts, name, price, price_missing``."""
    return split_quote_payloads(payloads)[0]


def quote_payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that give no quote, with all stored columns and the first reason that applies."""
    return split_quote_payloads(payloads)[1]


def split_quote_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed quotes, quarantined payloads) from one classification of the payloads."""
    c = classify_quote_payloads(payloads)
    good = c.filter(F.col("reason").isNull()).select(
        "payload_id", F.col("quote_symbol").alias("symbol"), "ts", "name", "price", "price_missing")
    bad = c.filter(F.col("reason").isNotNull()).select("payload_id", "symbol", "ts", "body", "reason")
    return good, bad
