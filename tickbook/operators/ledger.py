"""Ledger operators: positions, cost basis, cash, mark-to-market, statements, history and ledger checks.

Positions and cash are never stored; they are derived from the signed ledger on every read (a buy has
positive shares and total, a sell negative ones). Every aggregate here is a ``groupBy`` with a map-side partial
aggregate, so a hot account or symbol is reduced before the shuffle. Joins to the current-quote table rely on
adaptive execution: the quote side (one row per symbol) is measured after its shuffle and broadcast only when it
is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise the join stays a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions import usd_text
from tickbook.operators.quotes import current_prices, priced_quotes
from tickbook.sources.schemas import SUM_MONEY


def trade_groups(trades: DataFrame) -> DataFrame:
    """Net shares and net cost per (user_id, symbol) over the whole ledger, closed positions included.

    Cash, open positions and valuations all derive from this one aggregate, so a job that needs several of them
    shuffles the ledger once (Spark reuses the identical exchange).
    """
    return (trades.groupBy("user_id", "symbol")
            .agg(F.sum("shares").alias("shares"), F.sum("total").cast(SUM_MONEY).alias("net_cost")))


def positions(trades: DataFrame) -> DataFrame:
    """Net shares and net cost per (user_id, symbol); closed (zero) positions dropped, short ones kept."""
    return trade_groups(trades).filter(F.col("shares") != 0)


def _cash_from_groups(accounts: DataFrame, groups: DataFrame) -> DataFrame:
    totals = groups.groupBy("user_id").agg(F.sum("net_cost").cast(SUM_MONEY).alias("traded_total"))
    return (accounts.select("user_id", "opening_cash")
            .join(totals, "user_id", "left")
            .select("user_id", "opening_cash",
                    F.coalesce("traded_total", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("traded_total"))
            .withColumn("cash", (F.col("opening_cash") - F.col("traded_total")).cast(SUM_MONEY)))


def unit_cost_exact(net_cost="net_cost", shares="shares") -> F.Column:
    """Net cost over net shares as an exact decimal (18 places), for exact rounding to cents."""
    return F.col(net_cost).cast("decimal(24,4)") / F.col(shares).cast("decimal(19,0)")


def cost_basis(trades: DataFrame) -> DataFrame:
    """Unit cost of each open position: net cost / net shares. Not FIFO and not an average purchase price."""
    return positions(trades).select(
        "user_id", "symbol", (F.col("net_cost").cast("double") / F.col("shares")).alias("unit_cost"))


def traded_totals(trades: DataFrame) -> DataFrame:
    return trades.groupBy("user_id").agg(F.sum("total").cast(SUM_MONEY).alias("traded_total"))


def cash_balances(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Cash of every account: opening cash minus the signed totals of its trades (may be negative)."""
    return (accounts.select("user_id", "opening_cash")
            .join(traded_totals(trades), "user_id", "left")
            .select("user_id", "opening_cash",
                    F.coalesce("traded_total", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("traded_total"))
            .withColumn("cash", (F.col("opening_cash") - F.col("traded_total")).cast(SUM_MONEY)))


def _positions_value() -> F.Column:
    return (F.when(F.coalesce("_unpriced", F.lit(0)) > 0, F.lit(None))
            .otherwise(F.coalesce("_mv", F.lit(0))).cast(SUM_MONEY))


def value_positions(open_positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Mark positions to market: ``shares * price``; both NULL when the symbol has no priced quote."""
    return (open_positions
            .join(prices, "symbol", "left")
            .withColumn("market_value", (F.col("shares") * F.col("price")).cast(SUM_MONEY)))


def position_values(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    return value_positions(positions(trades), current_prices(quotes)).select(
        "user_id", "symbol", "shares", "price", "market_value")


def account_values(accounts: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Cash plus market value of the open positions; NULL when any position has no price.

    The ledger is aggregated once per (account, symbol); cash, open positions and their value are conditional
    sums over that small aggregate, so the trades are scanned and shuffled once.
    """
    valued = value_positions(trade_groups(trades), current_prices(quotes))
    is_open = F.col("shares") != 0
    per_user = valued.groupBy("user_id").agg(
        F.sum("net_cost").cast(SUM_MONEY).alias("traded_total"),
        F.count_if(is_open).alias("open_positions"),
        F.sum(F.when(is_open, F.col("market_value"))).cast(SUM_MONEY).alias("_mv"),
        F.count_if(is_open & F.col("market_value").isNull()).alias("_unpriced"))
    cash = (F.col("opening_cash") - F.coalesce("traded_total", F.lit(0))).cast(SUM_MONEY)
    return (accounts.select("user_id", "opening_cash").join(per_user, "user_id", "left")
            .select("user_id", cash.alias("cash"),
                    F.coalesce("open_positions", F.lit(0)).cast("bigint").alias("open_positions"),
                    _positions_value().alias("positions_value"))
            .withColumn("account_value", (F.col("cash") + F.col("positions_value")).cast(SUM_MONEY)))


def portfolio_statement(accounts: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """The portfolio page for every account at once.

    One row per open position of an existing account, numbered within the account by net cost descending
    (then symbol), with unit cost, current price, market value, cash and account total, plus dollar text.
    The ledger is aggregated once per (account, symbol) with a map-side partial aggregate; cash and the account
    total are window sums over an account's aggregated rows (at most one per traded symbol), so the trades are
    scanned and shuffled once.
    """
    valued = (value_positions(trade_groups(trades), current_prices(quotes))
              .join(accounts.select("user_id", "opening_cash"), "user_id", "inner"))
    account = Window.partitionBy("user_id")
    is_open = F.col("shares") != 0
    ranked = Window.partitionBy("user_id").orderBy(F.col("net_cost").desc(), F.col("symbol"))
    with_totals = valued.select(
        "*",
        F.sum("net_cost").over(account).alias("traded_total"),
        F.sum(F.when(is_open, F.col("market_value"))).over(account).alias("_mv"),
        F.count_if(is_open & F.col("market_value").isNull()).over(account).alias("_unpriced"),
    ).filter(is_open)
    out = (with_totals
           .withColumn("position_rank", F.row_number().over(ranked))
           .withColumn("cash", (F.col("opening_cash") - F.col("traded_total")).cast(SUM_MONEY))
           .withColumn("account_value", (F.col("cash") + _positions_value()).cast(SUM_MONEY)))
    return out.select(
        "user_id", F.col("position_rank").cast("int"), "symbol", "shares", "net_cost",
        (F.col("net_cost").cast("double") / F.col("shares")).alias("unit_cost"),
        "price", "market_value", "cash", "account_value",
        usd_text(unit_cost_exact()).alias("unit_cost_text"),
        usd_text("market_value").alias("market_value_text"),
        usd_text("account_value").alias("account_value_text"))


def sellable_positions(accounts: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """The sell form for every account: non-zero holdings with the current price, by net cost descending."""
    pos = positions(trades).join(accounts.select("user_id"), "user_id", "left_semi")
    ranked = Window.partitionBy("user_id").orderBy(F.col("net_cost").desc(), F.col("symbol"))
    return (value_positions(pos, current_prices(quotes))
            .select("user_id", "symbol", "shares", "price", usd_text("price").alias("price_text"),
                    F.row_number().over(ranked).cast("int").alias("list_rank")))


def shown_entry() -> list[F.Column]:
    """``action, shares, total`` of a ledger row as the trading screen shows it."""
    sold = (F.col("total") < 0) & (F.col("shares") < 0)
    return [F.when(sold, "Sold").otherwise("Bought").alias("action"),
            *[F.when(sold, -F.col(c)).otherwise(F.col(c)).alias(c) for c in ("shares", "total")]]


def trade_history(trades: DataFrame) -> DataFrame:
    """Every ledger entry as Bought or Sold with positive quantities and a unit price, numbered per account.

    A row is 'Sold' only when both total and shares are negative; a free sell (total 0) stays 'Bought' with
    negative shares, as the trading screen shows it. ``seq`` orders an account's rows by (trade_ts, trade_id) and
    is computed in (account, hour) slices without placing a whole account in one task (see ``sequence_within``).
    """
    rows = trades.select(
        "trade_id", "user_id", "symbol", *shown_entry(),
        F.to_timestamp(F.concat_ws(" ", "trade_date", "trade_time"), "yyyy-MM-dd HH:mm:ss").alias("trade_ts"),
        F.concat_ws(" ", "trade_date", F.substring("trade_time", 1, 2)).alias("_bucket"))
    rows = rows.withColumn("unit_price", F.try_divide(F.col("total").cast("double"), F.col("shares")))
    seq = sequence_within(rows, "user_id", "_bucket", ["trade_ts", "trade_id"], "seq")
    return seq.select("trade_id", "user_id", "symbol", "action", "shares", "total", "unit_price", "trade_ts",
                      F.col("seq").cast("int"))


def sequence_within(df: DataFrame, key: str, bucket: str, order: list[str], name: str) -> DataFrame:
    """Number rows 1, 2, ... within ``key`` in ``(bucket, *order)`` order without a per-key window.

    A plain ``row_number`` over ``partitionBy(key)`` sorts a whole key in one task, which a hot account turns
    into a straggler. Here rows are numbered within (key, bucket) slices, the slice sizes are counted (a small
    table: one row per key and bucket) and turned into running offsets, and each row adds its slice's offset.
    ``bucket`` must be monotone with the order (a date for time-ordered rows).
    """
    in_slice = Window.partitionBy(key, bucket).orderBy(*order)
    sizes = df.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_slice_rows"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, bucket, F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_offset"))
    return (df.withColumn("_in_slice", F.row_number().over(in_slice))
            .join(offsets, [key, bucket], "inner")
            .withColumn(name, F.col("_offset") + F.col("_in_slice"))
            .drop("_offset", "_in_slice"))


def ledger_anomalies(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Accounts whose unvalidated ledger breaks a rule a validated ledger keeps.

    Flags: no accounts row, negative cash, symbols held short, free trades (total 0), and double submissions
    (rows beyond the first of identical symbol, shares, total, date and time). Only flagged accounts are listed.
    """
    copies = (trades.groupBy("user_id", "symbol", "shares", "total", "trade_date", "trade_time")
              .agg(F.count(F.lit(1)).alias("_copies"),
                   F.count_if(F.col("total") == 0).alias("_free"),
                   F.sum("total").alias("_total"))
              .groupBy("user_id", "symbol")
              .agg(F.sum("_copies").alias("_rows"), F.sum(F.col("_copies") - 1).alias("_extra"),
                   F.sum("_free").alias("_free"), F.sum("_total").alias("_total"),
                   F.sum(F.col("shares") * F.col("_copies")).alias("_shares"))
              .groupBy("user_id")
              .agg(F.sum("_extra").alias("double_submits"), F.sum("_free").alias("free_trades"),
                   F.sum("_total").cast(SUM_MONEY).alias("traded_total"),
                   F.count_if(F.col("_shares") < 0).alias("short_positions"))
              .withColumn("_in_trades", F.lit(True)))
    known = accounts.select("user_id", "opening_cash", F.lit(True).alias("_known"))
    both = known.join(copies, "user_id", "full_outer")
    flagged = both.select(
        "user_id",
        F.col("_known").isNull().alias("unknown_account"),
        F.coalesce(F.col("_known") & ((F.col("opening_cash") - F.coalesce("traded_total", F.lit(0))) < 0),
                   F.lit(False)).alias("negative_cash"),
        F.coalesce("short_positions", F.lit(0)).cast("bigint").alias("short_positions"),
        F.coalesce("free_trades", F.lit(0)).cast("bigint").alias("free_trades"),
        F.coalesce("double_submits", F.lit(0)).cast("bigint").alias("double_submits"))
    return flagged.filter(F.col("unknown_account") | F.col("negative_cash") | (F.col("short_positions") > 0)
                          | (F.col("free_trades") > 0) | (F.col("double_submits") > 0))


# ---------------------------------------------------------------------------------------------------------------
# The ledger over time

def running_sums(df: DataFrame, keys: list[str], bucket: str, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add ``{name: column}`` running sums within ``keys`` in ``(bucket, *order)`` order, current row included.

    As in ``sequence_within``, rows are summed within (keys, bucket) slices and each slice adds the total of the
    earlier ones, so a hot account is spread over many tasks. Keys with a NULL ``bucket`` are summed in one piece.
    """
    in_slice = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    slices = df.filter(F.col(bucket).isNotNull()).groupBy(*keys, bucket).agg(*[F.sum(c).alias(f"_slice_{name}") for name, c in sums.items()])
    offsets = slices.select(*keys, bucket, *[F.sum(f"_slice_{name}").over(before).alias(f"_before_{name}") for name in sums])
    summed = df.select("*", *[F.sum(c).over(in_slice).alias(name) for name, c in sums.items()])
    return summed.join(offsets, [*keys, bucket], "left").select(
        *df.columns, *[(F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in sums])


def account_ledger(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Every trade with the account's cash and its holding of the symbol right after it.

    Trades apply in the order of date, time and id. Cash is NULL for accounts that don't exist. Cash and holdings may
    be negative, as the ledger is not validated.
    """
    order = ["trade_time", "trade_id"]
    rows = trades.withColumn("_hour", F.concat_ws(" ", "trade_date", F.substring("trade_time", 1, 2)))
    rows = running_sums(rows, ["user_id"], "_hour", order, {"_spent": "total"})
    rows = running_sums(rows, ["user_id", "symbol"], "_hour", order, {"shares_after": "shares"})
    return (rows.join(accounts.select("user_id", "opening_cash"), "user_id", "left")
            .select("trade_id", "user_id", "symbol", "shares", "total", "trade_date", "trade_time",
                    (F.col("opening_cash") - F.col("_spent")).cast(SUM_MONEY).alias("cash_after"), "shares_after"))


def part_of_total(taken: str, total: str, shares: str) -> F.Column:
    """``taken * total / shares``, rounded half away from zero to four places in exact integer arithmetic.

    The total is split into whole ten-thousandths a share and a rest below the share count, so that no product exceeds
    38 digits however large the total is.
    """
    count, div = "decimal(19,0)", lambda a, b: F.call_function("div", a, b)
    whole, part = F.abs(F.col(shares)).cast(count), F.col(taken).cast(count)
    units = F.abs(F.col(total) * F.lit(10000)).cast("decimal(38,0)")
    each = div(units, whole).cast(count)
    rest = part * (units - each * whole).cast(count)
    low = div(rest, whole).cast(count)
    up = F.when((rest - low * whole) * F.lit(2) >= whole, 1).otherwise(0)
    rounded = (part * each + low + up).cast("decimal(34,0)")
    signed = F.when((F.col(total) < 0) != (F.col(shares) < 0), -rounded).otherwise(rounded)
    return (signed / F.lit(10000)).cast(SUM_MONEY)


def with_gains(entries: DataFrame, order: list[str]) -> DataFrame:
    """Add ``matched_shares``, ``cost``, ``proceeds`` and ``gain`` to every sale; they are NULL for other entries.

    Number the purchased shares in buying order. Sales use them up in the same order, so each purchase and each sale
    covers one run of numbers, and the ends of all runs cut the line into pieces of one purchase and one sale each.
    The shares matched so far are those sold so far plus the lowest level below zero that the running holding has
    reached: what was sold without a holding stays unmatched. One shuffle by account and symbol serves every step.
    ``order`` must be unique within an account and symbol.
    """
    pair = Window.partitionBy("user_id", "symbol")
    in_time = pair.orderBy(*order)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    is_sale = F.col("shares") < 0
    rows = (entries
            .withColumn("_held", F.sum("shares").over(so_far))
            .withColumn("_bought", F.sum(F.greatest("shares", F.lit(0))).over(so_far))
            .withColumn("_used", F.col("_bought") - F.col("_held") + F.least(F.min("_held").over(so_far), F.lit(0)))
            .withColumn("_matched", F.col("_used") - F.lag("_used", 1, 0).over(in_time))
            .withColumn("_end", F.when(is_sale, F.col("_used")).otherwise(F.col("_bought")))
            .withColumn("_unmatched", is_sale & (F.col("_matched") == 0)))
    # From the last share back to the first; unmatched sales come first among equal ends, so their piece is empty.
    backwards = pair.orderBy(F.col("_end").desc(), F.col("_unmatched").desc())
    seen = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sale = F.struct(*order)
    pieces = rows.select(
        "*",
        F.when(F.col("_unmatched"), sale)
        .otherwise(F.last(F.when(is_sale & ~F.col("_unmatched"), sale), ignorenulls=True).over(seen)).alias("_sale"),
        F.last(F.when(F.col("shares") > 0, F.struct("shares", "total")), ignorenulls=True).over(seen).alias("_buy"),
        (F.col("_end") - F.lead("_end", 1, 0).over(backwards)).alias("_taken"))
    # A sale's own entry ends its last piece, so the costs of all its pieces add up there.
    cost = F.when(F.col("_taken") > 0, part_of_total("_taken", "_buy.total", "_buy.shares"))
    costs = F.sum("_cost").over(Window.partitionBy("user_id", "symbol", "_sale"))
    return (pieces.withColumn("_cost", cost)
            .withColumn("cost", F.when(is_sale, F.coalesce(costs, F.lit(0)).cast(SUM_MONEY)))
            .withColumn("matched_shares", F.when(is_sale, F.col("_matched")))
            .withColumn("proceeds", F.when(is_sale, part_of_total("_matched", "total", "shares")))
            .withColumn("gain", (F.col("proceeds") - F.col("cost")).cast(SUM_MONEY))
            .select(*entries.columns, "matched_shares", "cost", "proceeds", "gain"))


def realized_gains(trades: DataFrame) -> DataFrame:
    """Profit or loss of every sale, its shares matched to the account's oldest unsold purchases of the symbol."""
    return (with_gains(trades.filter(F.col("shares") != 0), ["trade_date", "trade_time", "trade_id"])
            .filter(F.col("shares") < 0)
            .select("trade_id", "user_id", "symbol", (-F.col("shares")).alias("sold_shares"), "matched_shares", "cost",
                    "proceeds", "gain"))


BUSY_ENTRIES = 100_000


def settled_history(accounts: DataFrame, trades: DataFrame, settled: DataFrame, busy_entries: int = BUSY_ENTRIES) -> DataFrame:
    """Every account's transactions after settlement: its trades, then its accepted orders, numbered from 1.

    Each row shows the entry as in ``trade_history``, the account's cash and its holding of the symbol right after it,
    and for a sale the gain as in ``realized_gains``. Cash is NULL for accounts that don't exist. Running columns follow
    the numbering: trades by date, time and id, then orders by time and id, even if an order is older than a trade.

    Entries are shuffled twice: by account for the numbering and cash, by account and symbol for holdings and gains.
    An account's opening cash is its first entry. Accounts with at least ``busy_entries`` entries are summed in slices.
    """
    entries = trades.select(
        "user_id", "trade_id", F.lit(None).cast("bigint").alias("order_id"), "trade_date", "trade_time", "symbol", "shares",
        F.col("total").cast(SUM_MONEY).alias("total"), F.lit("0").alias("_part"), F.col("trade_time").alias("_time"),
        F.col("trade_id").alias("_id"))
    accepted = settled.filter(F.col("status") == "accepted").select(
        "user_id", F.lit(None).cast("bigint").alias("trade_id"), "order_id",
        F.date_format("ts", "yyyy-MM-dd").alias("trade_date"), F.date_format("ts", "HH:mm:ss").alias("trade_time"),
        "symbol", "shares", F.col("total").cast(SUM_MONEY).alias("total"), F.lit("1").alias("_part"),
        F.date_format("ts", "HH:mm:ss.SSSSSS").alias("_time"), F.col("order_id").alias("_id"))
    opening = accounts.select("user_id", (-F.col("opening_cash")).cast(SUM_MONEY).alias("total"), F.lit("").alias("_part"),
                              F.lit(1).alias("_opened"))
    both = entries.unionByName(accepted)
    busy = both.groupBy("user_id").count().filter(F.col("count") >= busy_entries).select("user_id", F.lit(True).alias("_busy"))
    rows = both.withColumn("_opened", F.lit(0)).unionByName(opening, allowMissingColumns=True).withColumn(
        "_hour", F.concat_ws(" ", "_part", "trade_date", F.substring("trade_time", 1, 2)))
    rows = rows.join(F.broadcast(busy), "user_id", "left").select(
        *rows.columns, (F.lit(1) - F.col("_opened")).alias("_one"), F.when(F.col("_busy"), F.col("_hour")).alias("_slice"))
    rows = running_sums(rows, ["user_id"], "_slice", ["_hour", "_time", "_id"],
                        {"_spent": "total", "seq": "_one", "_known": "_opened"}).filter(F.col("_opened") == 0)
    rows = rows.select("user_id", "seq", "trade_id", "order_id", "trade_date", "trade_time", "symbol", "shares", "total",
                       F.when(F.col("_known") > 0, -F.col("_spent")).cast(SUM_MONEY).alias("cash_after"))
    to_date = Window.partitionBy("user_id", "symbol").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("shares_after", F.sum(F.col("shares").cast("decimal(19,0)")).over(to_date).cast("decimal(38,0)"))
    return (with_gains(rows, ["seq"])
            .select("user_id", "seq", "trade_id", "order_id", "trade_date", "trade_time", "symbol", *shown_entry(),
                    "cash_after", "shares_after", "gain")
            .withColumn("unit_price", F.try_divide(F.col("total").cast("double"), F.col("shares")))
            .select("user_id", "seq", "trade_id", "order_id", "trade_date", "trade_time", "symbol", "action", "shares",
                    "total", "unit_price", "cash_after", "shares_after", "gain"))


def _at_each_month_end(changes: DataFrame, keys: list[str], months: F.Column) -> DataFrame:
    """Repeat each row of ``changes`` for its own month and the following ones up to the key's next change."""
    following = F.lead("month_end").over(Window.partitionBy(*keys).orderBy("month_end"))
    dated = changes.withColumn("_from", F.col("month_end")).withColumn("_next", following)
    lasting = F.filter(months, lambda m: (m >= F.col("_from")) & (F.col("_next").isNull() | (m < F.col("_next"))))
    return dated.withColumn("month_end", F.explode(lasting)).drop("_from", "_next")


def account_value_history(accounts: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Cash, open positions and total value of every account at the end of each month in which anyone traded.

    Positions are valued at the last price known by then; without one, the account's value is NULL. The ledger is
    reduced to one row per account, symbol and month before anything is carried forward. From then on an account's rows
    stay together, so that the months carried forward are not shuffled.
    """
    month = F.last_day(F.to_date("trade_date"))
    # One entry per calendar month of the ledger.
    ends = sorted(r.month_end for r in trades.select(month.alias("month_end")).distinct().collect() if r.month_end)
    months = F.array(*[F.lit(end) for end in ends]).cast("array<date>")
    to_date = Window.partitionBy("user_id", "symbol").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    held = (trades.groupBy("user_id", "symbol", month.alias("month_end"))
            .agg(F.sum("shares").alias("shares"), F.sum("total").cast(SUM_MONEY).alias("net_cost"))
            .repartition("user_id")
            .select("user_id", "symbol", "month_end", F.sum("shares").over(to_date).alias("shares"),
                    F.sum("net_cost").over(to_date).cast(SUM_MONEY).alias("net_cost")))
    last_quotes = (priced_quotes(quotes).groupBy("symbol", F.last_day(F.to_date("ts")).alias("month_end"))
                   .agg(F.max(F.struct("ts", "quote_id", "price")).alias("quote"))
                   .select("symbol", "month_end", "quote.price"))
    valued = (_at_each_month_end(held, ["user_id", "symbol"], months)
              .join(_at_each_month_end(last_quotes, ["symbol"], months), ["symbol", "month_end"], "left"))
    is_open = F.col("shares") != 0
    value = (F.col("shares") * F.col("price")).cast(SUM_MONEY)
    per_account = valued.groupBy("user_id", "month_end").agg(
        F.sum("net_cost").cast(SUM_MONEY).alias("spent"), F.count_if(is_open).alias("open_positions"),
        F.sum(F.when(is_open, value)).cast(SUM_MONEY).alias("_mv"),
        F.count_if(is_open & F.col("price").isNull()).alias("_unpriced"))
    # At most one entry per month.
    by_month = per_account.filter(F.col("month_end").isNotNull()).groupBy("user_id").agg(F.map_from_entries(F.collect_list(
        F.struct("month_end", F.struct("spent", "open_positions", "_mv", "_unpriced")))).alias("_months"))
    return (accounts.select("user_id", "opening_cash").join(by_month, "user_id", "left")
            .select("user_id", "opening_cash", "_months", F.explode(months).alias("month_end"))
            .select("user_id", "opening_cash", "month_end", F.try_element_at("_months", "month_end").alias("_month"))
            .select("user_id", "opening_cash", "month_end", "_month.*")
            .select("user_id", "month_end",
                    (F.col("opening_cash") - F.coalesce("spent", F.lit(0))).cast(SUM_MONEY).alias("cash"),
                    F.coalesce("open_positions", F.lit(0)).cast("bigint").alias("open_positions"),
                    _positions_value().alias("positions_value"))
            .withColumn("account_value", (F.col("cash") + F.col("positions_value")).cast(SUM_MONEY)))
