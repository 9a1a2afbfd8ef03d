"""Even shards from sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together. Keys drawn in
proportion to size give splitters that cut this order into many ranges of similar size; the
exact size of every range is then measured, overfull ranges are divided by text, and runs of
neighbouring ranges become the shards. Texts with very many copies are placed first, each whole
in the emptiest shard; only one that is too large for a shard is divided by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, saved
from tessera.operators.rows import with_columns_once

SHARDS = 16
# A power of two, so that a range is found by halving.
RANGES = 4096
DRAWS_PER_RANGE = 8
# A range this many times its fair size is divided.
OVERFULL = 4


def splitters(sized: DataFrame, total: int, ranges: int = RANGES) -> list[int]:
    """At most ``ranges - 1`` keys that cut ``sized`` (_key, doc_id, size) into ranges of similar size.

    Rows are drawn with a chance in proportion to their size. About ``DRAWS_PER_RANGE *
    ranges`` keys reach the driver, however large the input is.
    """
    chance = F.col("size") * (DRAWS_PER_RANGE * ranges / max(total, 1))
    draw = F.pmod(F.xxhash64("_key", "doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    keys = [r[0] for r in sized.where(draw < chance).select("_key").orderBy("_key").collect()]
    step = len(keys) / ranges
    return sorted({keys[int(step * i)] for i in range(1, ranges)}) if keys else []


def place_common_texts(sizes: dict[int, int], total: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """A shard for each text that fits into one, the largest first, and the room that this leaves in every shard."""
    room = [total / shards] * shards
    home = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        if size <= total / shards:
            home[key] = room.index(max(room))
            room[home[key]] -= size
    return home, [max(left, 0.0) for left in room]


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) a ``shard`` and a ``slot`` in it.

    Shards hold nearly the same number of bytes (text in UTF-8, plus one for each row). Equal
    texts share a shard, unless all their copies are larger than a shard. Null texts count as
    empty. Repeated rows each have a slot of their own. Returns doc_id, size, text_crc32, shard and slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_key"),
    )
    sized = saved(sized)
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bounds = splitters(sized, total)
    if bounds:
        bounds += [2**63 - 1] * (RANGES - len(bounds))
        halves = F.lit([RANGES >> i for i in range(1, RANGES.bit_length())])
        at = F.aggregate(
            halves, F.lit(0), lambda low, step: low + F.when(F.get(F.lit(bounds), low + step - 1) <= F.col("_key"), step).otherwise(0)
        )
    else:
        at = F.lit(0)
    ranged = with_columns_once(sized, {"_range": at})
    fair = max(total / RANGES, 1.0)
    # Texts this large number at most RANGES / OVERFULL.
    common = saved(sized.groupBy("_key").agg(F.sum("size").alias("_bytes")).where(F.col("_bytes") > OVERFULL * fair).select("_key", "_bytes"))
    sizes = {r["_key"]: r["_bytes"] for r in common.collect()}
    home, room = place_common_texts(sizes, total, shards)
    ranged = ranged.join(F.broadcast(common.select("_key", F.col("_key").alias("_text"))), "_key", "left")
    # A common text is a range of its own.
    ranged = ranged.withColumns({"_range": F.when(F.col("_text").isNull(), F.col("_range")).otherwise(RANGES), "_text": F.coalesce("_text", F.lit(0))})
    parts = F.when(F.col("_bytes") > OVERFULL * fair, F.ceil(F.col("_bytes") / fair)).otherwise(1).cast("int")
    # One row per range, so this side is small whatever the input.
    measured = ranged.groupBy("_range", "_text").agg(F.sum("size").alias("_bytes")).select("_range", "_text", parts.alias("_parts"))
    divided_by = F.when(F.col("_range") == RANGES, F.xxhash64("doc_id")).otherwise(F.xxhash64("_key"))
    part = F.pmod(divided_by, F.col("_parts")).cast("int")
    unit = F.struct(F.col("_range").alias("range"), F.col("_text").alias("text"), part.alias("part")).alias("_unit")
    placed = ranged.join(F.broadcast(measured), ["_range", "_text"]).select(*sized.columns, unit)
    units = placed.groupBy("_unit").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    own = F.lit(None).cast("int")
    if home:
        shard_of = F.create_map(*[F.lit(x) for item in home.items() for x in item])
        own = F.when(F.col("_unit.range") == RANGES, F.try_element_at(shard_of, F.col("_unit.text"))).cast("int")
    units = units.withColumn("_home", own)
    # All other ranges fill the room that is left, in order.
    loose = F.when(F.col("_home").isNull(), F.col("_bytes")).otherwise(0)
    before = Window.orderBy("_unit").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum(loose).over(before) - F.col("_bytes") / 2
    scale = (total - sum(sizes[key] for key in home)) / max(sum(room), 1.0)
    edges = F.lit([sum(room[: i + 1]) * scale for i in range(shards - 1)]).cast("array<double>")
    units = units.withColumn("_middle", middle)
    units = units.withColumn("shard", F.coalesce("_home", F.size(F.filter(edges, lambda edge: edge <= F.col("_middle")))))
    in_shard = Window.partitionBy("shard").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    units = units.withColumn("_first", F.coalesce(F.sum("_rows").over(in_shard), F.lit(0))).select("_unit", "shard", "_first")
    order = Window.partitionBy("_unit").orderBy("_key", "doc_id")
    slot = F.col("_first") + F.row_number().over(order) - 1
    return placed.join(units, "_unit").select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, under the law of equal bytes."""
    placed = assign_shards(documents(spark, folder))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
