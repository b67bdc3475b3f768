"""Order operators: as-of pricing, stateless validation, signed entries, balance checks and settlement.

Orders are re-delivered with identical values, so each ``order_id`` is taken once. Symbols are trimmed of
Unicode white space and upper-cased; share counts are ASCII digits that fit a BIGINT; the one-share sides count
as exactly one share.
"""

from __future__ import annotations

from collections.abc import Iterator
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbook.functions import money_units, normalize_symbol, parse_share_count
from tickbook.operators.ledger import cash_balances, running_sums
from tickbook.operators.quotes import priced_quotes
from tickbook.sources.schemas import MONEY, SUM_MONEY

BUY_SIDES = ("BUY", "BUY_ONE")
SELL_SIDES = ("SELL", "SELL_ONE")
ONE_SHARE_SIDES = ("BUY_ONE", "SELL_ONE")


def distinct_orders(order_requests: DataFrame) -> DataFrame:
    """One row per ``order_id``, symbol normalised.

    Re-deliveries are identical copies, so a whole-row ``distinct`` suffices: a hash aggregate with a map-side
    combine (a keyed ``dropDuplicates`` would need a sort-based aggregate over the text columns).
    """
    return order_requests.distinct().withColumn("symbol", normalize_symbol("symbol"))


ROWS_PER_TASK = 100_000


def task_count(rows: int, spark: SparkSession) -> int:
    """Number of partitions that keeps the memory of a task the same however many ``rows`` there are."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def _dealt(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def price_orders(orders: DataFrame, quotes: DataFrame, bucket_seconds: int = 3600, partitions: int | None = None) -> DataFrame:
    """Price each order at its symbol's latest priced quote with ``ts`` at or before the order's ``ts``.

    A backward as-of join that never puts a whole symbol in one task: time is cut into buckets of
    ``bucket_seconds``. Within a (symbol, bucket) slice, quotes and orders are merged in time order (a quote at
    the order's exact ts counts; among equal ts the larger quote_id wins) and each order takes the last quote
    seen. An order whose slice has no earlier quote takes the newest quote of the symbol's earlier buckets,
    found by a running max over a small table of one row per active (symbol, bucket). ``orders`` must have a
    normalised ``symbol`` (NULL for none); output adds ``quote_id`` and ``price``. Copies of an order meet in its slice,
    so each order comes out once without a shuffle of its own. The slices are spread over ``partitions`` tasks, if given.
    """
    bucket = (F.unix_seconds(F.col("ts")) / F.lit(bucket_seconds)).cast("bigint")
    q = priced_quotes(quotes).select("symbol", "ts", "quote_id", "price", bucket.alias("_bucket"))
    o = orders.filter(F.col("symbol").isNotNull()).withColumn("_bucket", bucket)
    o_cols = o.columns
    quote_struct = F.struct(F.col("ts").alias("qts"), "quote_id", "price")
    merged = (q.select("symbol", "_bucket", "ts", F.lit(0).alias("_kind"), F.col("quote_id").alias("_qid"),
                       quote_struct.alias("_q"), *[F.lit(None).cast(o.schema[c].dataType).alias(f"_o_{c}")
                                                   for c in o_cols if c not in ("symbol", "_bucket", "ts")])
              .unionByName(o.select("symbol", "_bucket", "ts", F.lit(1).alias("_kind"),
                                    F.lit(None).cast("bigint").alias("_qid"),
                                    F.lit(None).cast(q.select(quote_struct.alias("s")).schema["s"].dataType)
                                    .alias("_q"),
                                    *[F.col(c).alias(f"_o_{c}") for c in o_cols
                                      if c not in ("symbol", "_bucket", "ts")])))
    slice_w = (Window.partitionBy("symbol", "_bucket").orderBy("ts", "_kind", "_qid")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_slice = (_dealt(merged, partitions, "symbol", "_bucket").withColumn("_in", F.last("_q", ignorenulls=True).over(slice_w))
                .filter(F.col("_kind") == 1).distinct())
    last_per_bucket = q.groupBy("symbol", "_bucket").agg(F.max(quote_struct).alias("_last"))
    active = (last_per_bucket
              .unionByName(o.select("symbol", "_bucket").distinct()
                           .withColumn("_last", F.lit(None).cast(last_per_bucket.schema["_last"].dataType)))
              .groupBy("symbol", "_bucket").agg(F.max("_last").alias("_last")))
    earlier = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = active.select("symbol", "_bucket", F.max("_last").over(earlier).alias("_carry"))
    priced = (in_slice.join(carry, ["symbol", "_bucket"], "left")
              .withColumn("_match", F.coalesce("_in", "_carry")))
    out_cols = [F.col(f"_o_{c}").alias(c) if c not in ("symbol", "ts") else F.col(c)
                for c in o_cols if c != "_bucket"]
    matched = priced.select(*out_cols, F.col("_match.quote_id").alias("quote_id"),
                            F.col("_match.price").alias("price"))
    unmatched = (orders.filter(F.col("symbol").isNull()).distinct()
                 .withColumn("quote_id", F.lit(None).cast("bigint")).withColumn("price", F.lit(None).cast(MONEY)))
    return matched.select(*orders.columns, "quote_id", "price").unionByName(unmatched)


def validate_orders(priced: DataFrame) -> DataFrame:
    """Add ``quantity`` and the first stateless failure: unknown_symbol, invalid_shares, zero_shares or valid."""
    quantity = F.when(F.col("side").isin(*ONE_SHARE_SIDES), F.lit(1).cast("bigint")) \
        .otherwise(parse_share_count("shares_text"))
    status = (F.when(F.col("price").isNull(), "unknown_symbol")
              .when(F.col("quantity").isNull(), "invalid_shares")
              .when(F.col("quantity") == 0, "zero_shares")
              .otherwise("valid"))
    return priced.withColumn("quantity", quantity).withColumn("status", status)


def signed_shares(quantity="quantity") -> F.Column:
    return F.when(F.col("side").isin(*BUY_SIDES), F.col(quantity)).otherwise(-F.col(quantity))


def order_entries(validated: DataFrame) -> DataFrame:
    """Signed ledger entries of the valid orders: buys add shares and cost, sells remove shares and credit cash."""
    valid = validated.filter(F.col("status") == "valid")
    shares = signed_shares()
    return valid.select(
        "order_id", "user_id", "symbol", shares.alias("shares"),
        (shares * F.col("price")).cast(SUM_MONEY).alias("total"),
        F.date_format("ts", "yyyy-MM-dd").alias("trade_date"), F.date_format("ts", "HH:mm:ss").alias("trade_time"))


def check_funds(validated: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Each valid buy of an existing account, alone against the account's current cash."""
    buys = validated.filter((F.col("status") == "valid") & F.col("side").isin(*BUY_SIDES))
    cash = cash_balances(accounts, trades).select("user_id", "cash")
    cost = (F.col("quantity") * F.col("price")).cast(SUM_MONEY)
    return (buys.join(cash, "user_id", "inner")
            .select("order_id", "user_id", cost.alias("cost"), "cash")
            .withColumn("funded", (F.col("cash") - F.col("cost")) >= 0))


def ledger_holdings(trades: DataFrame) -> DataFrame:
    """Shares held per (user_id, symbol) over every ledger row, closed positions included (``traded``)."""
    return trades.groupBy("user_id", "symbol").agg(F.sum("shares").alias("held")).withColumn("traded", F.lit(True))


def check_holdings(validated: DataFrame, accounts: DataFrame, trades: DataFrame,
                   allow_untraded_short: bool = False) -> DataFrame:
    """Each valid sell of an existing account, alone against the shares the ledger holds."""
    sells = (validated.filter((F.col("status") == "valid") & F.col("side").isin(*SELL_SIDES))
             .join(accounts.select("user_id"), "user_id", "left_semi"))
    out = (sells.join(ledger_holdings(trades), ["user_id", "symbol"], "left")
           .select("order_id", "user_id", "symbol", "quantity",
                   F.coalesce("held", F.lit(0)).cast("bigint").alias("held"),
                   F.coalesce("traded", F.lit(False)).alias("traded")))
    covered = F.col("quantity") <= F.col("held")
    if allow_untraded_short:
        covered = covered | ~F.col("traded")
    return out.withColumn("covered", covered)


# ---------------------------------------------------------------------------------------------------------------
# Settlement

SETTLED_COLUMNS = ["order_id", "user_id", "ts", "side", "symbol", "quantity", "price", "status", "shares", "total",
                   "cash_after"]

_EVENT_SCHEMA = ("user_id bigint, kind int, ts timestamp, order_id bigint, side string, symbol string, "
                 "quantity string, price_units string, status string, amount string")
_SETTLE_OUT = ("order_id bigint, user_id bigint, ts timestamp, side string, symbol string, quantity string, "
               "price_units string, status string, shares string, cash string")

_SCALE = 10000


class AccountBook:
    """Cash (in ten-thousandths) and holdings of one account, and the settlement rule for one order.

    Holdings keep zero entries: a symbol that was traded and closed differs from one never traded.
    """

    __slots__ = ("cash", "held", "allow_untraded_short")

    def __init__(self, cash_units: int, allow_untraded_short: bool = False):
        self.cash = cash_units
        self.held: dict[str, int] = {}
        self.allow_untraded_short = allow_untraded_short

    def apply(self, side: str, symbol: str, quantity: int, price_units: int, status: str) -> tuple[str, int | None]:
        """Apply one order; returns (status, signed shares or None). A rejected order changes nothing."""
        if status != "valid":
            return status, None
        amount = quantity * price_units
        if side in BUY_SIDES:
            if self.cash - amount < 0:
                return "insufficient_cash", None
            self.cash -= amount
            self.held[symbol] = self.held.get(symbol, 0) + quantity
            return "accepted", quantity
        held = self.held.get(symbol)
        if quantity <= (held or 0) or (self.allow_untraded_short and held is None):
            self.cash += amount
            self.held[symbol] = (held or 0) - quantity
            return "accepted", -quantity
        return "insufficient_shares", None


def money_text(units: int) -> str:
    """A count of ten-thousandths, of any size, as decimal text."""
    whole, part = divmod(abs(units), _SCALE)
    return f"{'-' if units < 0 else ''}{whole}.{part:04d}"


def units_to_money(col: str, precision: int = 38) -> F.Column:
    """Exact DECIMAL(p,4) from an integer count of ten-thousandths."""
    return (F.col(col).cast("decimal(38,0)") / F.lit(_SCALE)).cast(f"decimal({precision},4)")


_PASSED_ON = ["order_id", "user_id", "ts", "side", "symbol", "quantity", "price_units"]


def _settle_partitions(allow_untraded_short: bool, by_symbol: bool = False):
    """Walk sorted events batch by batch. The loop only decides; what an order brought along is passed on by column."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book, current = None, None  # book stays None for an account without a starting row (unknown account)
        for pdf in batches:
            users, symbols = pdf["user_id"].tolist(), pdf["symbol"].tolist()
            events = zip(zip(users, symbols) if by_symbol else users, symbols,
                         *(pdf[c].tolist() for c in ("kind", "side", "quantity", "price_units", "status", "amount")))
            settled, outcomes = [], []
            for place, (key, symbol, kind, side, quantity, price_units, status, amount) in enumerate(events):
                if key != current:
                    current, book = key, None
                if kind == 0:
                    book = AccountBook(int(amount), allow_untraded_short)
                    continue
                if book is None:
                    outcome = "unknown_account", None, None
                elif kind == 1:
                    book.held[symbol] = int(amount)
                    continue
                else:
                    shares = None
                    if status == "valid":
                        status, shares = book.apply(side, symbol, int(quantity), int(price_units), status)
                    outcome = status, None if shares is None else str(shares), money_text(book.cash)
                settled.append(place)
                outcomes.append(outcome)
            if settled:
                out = pdf[_PASSED_ON].take(settled)
                out["status"], out["shares"], out["cash"] = zip(*outcomes)
                yield out
    return run


def settlement_events(validated: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """The per-account event stream settlement walks: a starting-cash row per account (kind 0), its ledger
    holdings (kind 1), then its orders (kind 2). All numbers travel as exact integer text (ten-thousandths or
    shares), as pandas would turn nullable integers into floats. The orders are read once; orders of unknown accounts simply have no starting row."""
    start = cash_balances(accounts, trades).select(
        "user_id", F.lit(0).alias("kind"),
        (F.col("cash") * F.lit(_SCALE)).cast("decimal(38,0)").cast("string").alias("amount"))
    holds = (ledger_holdings(trades).join(accounts.select("user_id"), "user_id", "left_semi")
             .select("user_id", F.lit(1).alias("kind"), "symbol", F.col("held").cast("string").alias("amount")))
    orders = validated.select("user_id", F.lit(2).alias("kind"), "ts", "order_id", "side", "symbol",
                              F.col("quantity").cast("string").alias("quantity"),
                              money_units("price").cast("string").alias("price_units"), "status")
    return (orders.unionByName(start, allowMissingColumns=True)
            .unionByName(holds, allowMissingColumns=True)
            .select(*[c.split(" ")[0] for c in _EVENT_SCHEMA.split(", ")]))


def settle_orders(validated: DataFrame, accounts: DataFrame, trades: DataFrame,
                  allow_untraded_short: bool = False, partitions: int | None = None) -> DataFrame:
    """Reconcile an order log against running cash and holdings, account by account in (ts, order_id) order.

    Each order of an existing account applies the stateless checks, then insufficient_cash (a buy that would
    take cash below 0) or insufficient_shares (a sell of more than held; never-traded symbols hold 0 unless
    ``allow_untraded_short``). Only accepted orders change state. Orders of unknown accounts get
    ``unknown_account`` and NULL cash.

    The walk is sequential per account. Events are hash-partitioned by account and sorted within partitions
    (an external, spilling sort), then streamed through ``mapInPandas`` one Arrow batch at a time, holding only
    the current account's cash and holdings; a very active account costs time in one task but never memory.
    ``partitions`` sets the number of tasks.
    """
    return _walk(settlement_events(validated, accounts, trades), ["user_id"], allow_untraded_short, partitions)


def _walk(events: DataFrame, keys: list[str], allow_untraded_short: bool, partitions: int | None = None) -> DataFrame:
    return (_dealt(events, partitions, *keys)
            .sortWithinPartitions(*keys, "kind", "ts", "order_id")
            .mapInPandas(_settle_partitions(allow_untraded_short, "symbol" in keys), _SETTLE_OUT)
            .select("order_id", "user_id", "ts", "side", "symbol", F.col("quantity").cast("bigint").alias("quantity"),
                    units_to_money("price_units", 18).alias("price"), "status",
                    F.col("shares").cast("bigint").alias("shares"), F.col("cash").cast(SUM_MONEY).alias("cash_after"))
            .withColumn("total", (F.col("shares") * F.col("price")).cast(SUM_MONEY))
            .select(*SETTLED_COLUMNS))


def settle_by_symbol(validated: DataFrame, accounts: DataFrame, trades: DataFrame,
                     allow_untraded_short: bool = False, partitions: int | None = None) -> DataFrame:
    """Settle as if no purchase lacked cash, so that one account's symbols are walked in different tasks.

    Holdings of a symbol depend on its own orders alone once cash is left aside. Running cash is then summed in time
    slices. Rows equal those of ``settle_orders`` for every account that ``overdrawn_accounts`` doesn't list.
    """
    known = accounts.select("user_id")
    events = settlement_events(validated, accounts, trades).filter(F.col("kind") > 0)
    orders, ample = events.filter(F.col("kind") == 2), "9" * 38
    books = (events.select("user_id", "symbol").distinct().join(known, "user_id", "left_semi")
             .select("user_id", F.lit(0).alias("kind"), "symbol", F.lit(ample).alias("amount")))
    held = events.filter(F.col("kind") == 1).join(orders.select("user_id").distinct(), "user_id", "left_semi")
    walked = _walk(orders.unionByName(held).unionByName(books, allowMissingColumns=True), ["user_id", "symbol"],
                   allow_untraded_short, partitions)
    hour = F.date_format("ts", "yyyy-MM-dd HH")
    spent = running_sums(walked.withColumn("_hour", hour).withColumn("_total", F.coalesce("total", F.lit(0).cast(SUM_MONEY))),
                         ["user_id"], "_hour", ["ts", "order_id"], {"_spent": "_total"})
    start = cash_balances(accounts, trades).select("user_id", F.col("cash").alias("_start"))
    return (spent.join(start, "user_id", "left")
            .withColumn("cash_after", (F.col("_start") - F.col("_spent")).cast(SUM_MONEY)).select(*SETTLED_COLUMNS))


def overdrawn_accounts(settled: DataFrame) -> DataFrame:
    """Accounts with an accepted purchase that left less than no cash."""
    bought = (F.col("status") == "accepted") & F.col("side").isin(*BUY_SIDES)
    return settled.filter(bought & (F.col("cash_after") < 0)).select("user_id").distinct()


def accepted_trades(settled: DataFrame, first_trade_id: F.Column | int) -> DataFrame:
    """Ledger rows of accepted orders. ``trade_id = first_trade_id + order_id`` is unique (order ids are) and
    needs no global numbering pass."""
    acc = settled.filter(F.col("status") == "accepted")
    return acc.select((F.lit(first_trade_id) + F.col("order_id")).alias("trade_id") if isinstance(first_trade_id, int)
                      else (first_trade_id + F.col("order_id")).alias("trade_id"),
                      "user_id", "symbol", "shares", F.col("total").cast(SUM_MONEY).alias("total"),
                      F.date_format("ts", "yyyy-MM-dd").alias("trade_date"),
                      F.date_format("ts", "HH:mm:ss").alias("trade_time"))


def settled_balances(settled: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Per account after settlement: cash, accepted and rejected order counts, open positions."""
    per = settled.groupBy("user_id").agg(
        F.max_by("cash_after", F.struct("ts", "order_id")).alias("_last_cash"),
        F.count_if(F.col("status") == "accepted").alias("accepted_orders"),
        F.count_if(F.col("status") != "accepted").alias("rejected_orders"))
    holdings = (trades.select("user_id", "symbol", "shares")
                .unionByName(settled.filter(F.col("status") == "accepted").select("user_id", "symbol", "shares"))
                .groupBy("user_id", "symbol").agg(F.sum("shares").alias("s"))
                .groupBy("user_id").agg(F.count_if(F.col("s") != 0).alias("open_positions")))
    return (cash_balances(accounts, trades).join(per, "user_id", "left").join(holdings, "user_id", "left")
            .select("user_id", F.coalesce("_last_cash", "cash").cast(SUM_MONEY).alias("cash"),
                    F.coalesce("accepted_orders", F.lit(0)).cast("bigint").alias("accepted_orders"),
                    F.coalesce("rejected_orders", F.lit(0)).cast("bigint").alias("rejected_orders"),
                    F.coalesce("open_positions", F.lit(0)).cast("bigint").alias("open_positions")))
