"""Explicit schemas of the landed tables. Reading with them avoids inference and pins money to DECIMAL(18,4)."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
SUM_MONEY = T.DecimalType(38, 4)

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("opening_cash", MONEY),
    T.StructField("created_ts", T.TimestampType()),
])

SIGNUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("requested_ts", T.TimestampType()),
])

CLOSURES = T.StructType([
    T.StructField("closure_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("requested_ts", T.TimestampType()),
])

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
])

QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
])

QUOTE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("shares", T.LongType()),
    T.StructField("total", MONEY),
    T.StructField("trade_date", T.StringType()),
    T.StructField("trade_time", T.StringType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("side", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("shares_text", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "signups": SIGNUPS,
    "closures": CLOSURES,
    "bars": BARS,
    "quotes": QUOTES,
    "quote_payloads": QUOTE_PAYLOADS,
    "trades": TRADES,
    "order_requests": ORDER_REQUESTS,
}

# The 25 model predictors, in the order the models are fitted on.
PREDICTORS = [
    "close_ratio_2", "trend_2", "close_ratio_5", "trend_5", "close_ratio_60", "trend_60",
    "close_ratio_250", "trend_250", "close_ratio_1000", "trend_1000", "return1", "volume_ratio_5",
    "volume_force", "momentum_5", "momentum_30", "volatility_5", "volatility_30", "rsi_14",
    "macd", "macd_signal", "macd_histogram", "bb_middle", "bb_upper", "bb_lower", "bb_width",
]
