"""Account operators: registration from sign-up requests and deletion by closure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.session import work_root
from tickbook.sources.schemas import MONEY

OPENING_CASH = "10000.0000"


def global_sequence(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Number rows 1..n by a unique ``order_col`` without funnelling them through one task.

    Rows are range-partitioned and sorted; each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits), and partition offsets come from a
    running sum over one count per partition, a table whose size is the partition count. The numbered rows are
    checkpointed first so both uses see one and the same numbering.
    """
    work_root(df.sparkSession)
    ordered = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) \
        .drop("_mid").checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_offset"))


def register_accounts(accounts: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every sign-up request and build the new accounts snapshot.

    Names compare exactly as typed. The first failing rule wins: empty_name (NULL or ''), name_taken (an
    existing username), duplicate_request (an earlier request for the same name); otherwise created. Created
    requests get ids after the current largest id, in request order, and 10,000 opening cash.
    Returns (report of every request, accounts snapshot with the new rows appended).
    """
    named = signups.filter(F.col("username").isNotNull() & (F.col("username") != ""))
    first = named.groupBy("username").agg(F.min("request_id").alias("_first"))
    taken = accounts.select("username").distinct().withColumn("_taken", F.lit(True))
    decided = (signups.join(first, "username", "left").join(taken, "username", "left")
               .withColumn("status",
                           F.when(F.col("username").isNull() | (F.col("username") == ""), "empty_name")
                           .when(F.col("_taken").isNotNull(), "name_taken")
                           .when(F.col("request_id") != F.col("_first"), "duplicate_request")
                           .otherwise("created")))
    top = accounts.agg(F.coalesce(F.max("user_id"), F.lit(0))).first()[0]  # one scalar: the id high-water mark
    created = global_sequence(decided.filter(F.col("status") == "created"), "request_id", "_rank") \
        .withColumn("user_id", F.lit(int(top)) + F.col("_rank"))
    report = (decided.filter(F.col("status") != "created")
              .select("request_id", "username", "status", F.lit(None).cast("bigint").alias("user_id"))
              .unionByName(created.select("request_id", "username", "status", "user_id")))
    snapshot = accounts.select("user_id", "username", "opening_cash", "created_ts").unionByName(
        created.select("user_id", "username", F.lit(OPENING_CASH).cast(MONEY).alias("opening_cash"),
                       F.col("requested_ts").alias("created_ts")))
    return report, snapshot


def delete_accounts(accounts: DataFrame, closures: DataFrame) -> DataFrame:
    """Accounts whose username matches no closure request exactly; the ledger is left untouched."""
    return accounts.join(closures.select("username").distinct(), "username", "left_anti") \
        .select("user_id", "username", "opening_cash", "created_ts")
