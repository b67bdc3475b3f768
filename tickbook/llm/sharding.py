"""Assignment of documents to a fixed number of shards of nearly equal size, equal texts together."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window, functions as F

SHARDS = 40
ROW_BYTES = 16
FINE = 64  # a group above 1/FINE of a shard is placed by itself; smaller ones travel in bundles
BUNDLES = 4096
CELL_ROWS = 20_000


def best_fit_decreasing(sizes: dict, capacity: int, shards: int) -> dict:
    """Shard of each item: largest first, each into the shard whose remaining room is the tightest that fits.

    An item that fits nowhere goes where most room is left. Ties go to the smaller key and shard.
    """
    rooms, placed = [(capacity, shard) for shard in range(shards)], {}
    for key in sorted(sizes, key=lambda key: (-sizes[key], key)):
        room, shard = rooms.pop(min(bisect_left(rooms, (sizes[key], -1)), shards - 1))
        placed[key] = shard
        insort(rooms, (room - sizes[key], shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    A document's size is its text's bytes plus ``ROW_BYTES``. Documents with equal texts are one group and share a
    shard, unless the group alone exceeds a shard; such a group is split by document id. Groups that weigh little
    against a shard are bundled by hash first, so the number of items to place is bounded whatever the input.
    Slots count from 0 without gaps within a shard. Null texts are a group of size ``ROW_BYTES`` each, with the
    checksum of an empty text; an empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("group"))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    total = groups.agg(F.sum("size").alias("size"), F.sum("n").alias("n")).first()
    capacity = -(-(total["size"] or 0) // shards)
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("int")
    item = F.when(F.col("size") * FINE > capacity, F.col("group"))  # fewer than shards * FINE groups
    items = groups.groupBy(item.alias("group"), F.when(item.isNull(), bundle).alias("bundle")).agg(
        F.sum("size").alias("size")).collect()
    sizes = {}
    for row in items:
        parts = 1 if row["group"] is None or row["size"] <= capacity else -(-row["size"] * 8 // capacity)
        for part in range(parts):
            sizes[row["group"] is None, row["group"] if row["group"] is not None else row["bundle"], part] = (
                row["size"] // parts)
    placed = best_fit_decreasing(sizes, capacity, shards)
    alone: dict[int, list[int]] = {}
    for (bundled, key, _), shard in sorted(placed.items()):
        if not bundled:
            alone.setdefault(key, []).append(shard)
    large = spark.createDataFrame(list(alone.items()), "`group` long, shards array<int>")
    bundles = F.array(*(F.lit(placed.get((True, k, 0), 0)) for k in range(BUNDLES)))
    spread = F.xxhash64("doc_id", F.lit("part"))
    shard = F.when(F.col("shards").isNotNull(), F.col("shards")[F.pmod(spread, F.size("shards")).cast("int")])
    put = rows.join(F.broadcast(large), "group", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce(shard, bundles[bundle]).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit((total["n"] or 0) // (shards * CELL_ROWS) + 1)).alias("cell"))
    return number_slots(put)


def number_slots(put: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, cell by cell, so that no task holds a whole shard."""
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = put.groupBy("shard", "cell").agg(F.count("*").alias("n")).select(
        "shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return put.withColumn("within", within).join(begins, ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("within")).alias("slot"))
