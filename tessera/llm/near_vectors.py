"""Near-duplicate vectors by randomly rotated binary codes.

Every vector is normalised, rotated at random and reduced to the signs of its coordinates. With
the code goes a correction factor, the inner product of code and vector, which makes the inner
product of a code with another vector an unbiased estimate of the true one, with a known error
bound. Vectors meet where some bits of their codes agree; there the estimates rule most pairs
out, and the cosine of the others is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.components import components

SIMILAR = 0.93
CODE_BITS = 256
# Estimates lie further than this many standard errors from the truth practically never.
ERROR_WIDTH = 4.0
# The chance to find a pair that is only just similar; closer pairs are found more surely.
FOUND = 0.998
SAMPLED_PAIRS = 8192
# Vectors of one label that should meet in a bucket by chance, and the most one task compares.
BUCKET = 64
BLOCK = 2048
MAX_KEY_BITS = 24
# Vectors that are encoded together at most.
ROWS_AT_ONCE = 1000


@lru_cache(maxsize=8)
def _rotation(dimensions: int) -> np.ndarray:
    """Orthonormal columns that turn a vector into at least ``CODE_BITS`` coordinates."""
    normal = np.random.default_rng(dimensions).standard_normal((max(CODE_BITS, dimensions), dimensions))
    return np.linalg.qr(normal)[0]


@lru_cache(maxsize=8)
def _differing(dimensions: int) -> np.ndarray:
    """In how many bits the codes of random pairs differ that are only just similar."""
    a, b = np.random.default_rng(dimensions).standard_normal((2, SAMPLED_PAIRS, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= np.einsum("ij,ij->i", a, b)[:, None] * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9)
    turn = _rotation(dimensions).T
    return ((a @ turn > 0) != ((SIMILAR * a + math.sqrt(1 - SIMILAR**2) * b) @ turn > 0)).sum(axis=1)


@lru_cache(maxsize=256)
def _keys_needed(bits: int, dimensions: int) -> int:
    """How many keys of ``bits`` bits find a pair with the chance ``FOUND``.

    All keys of a vector come from one code. Pairs whose codes differ in more bits than most are
    missed by every key more often, so the chance is averaged over pairs.
    """
    width = max(CODE_BITS, dimensions)
    apart = 1 - np.prod([np.maximum(1 - _differing(dimensions) / (width - i), 0) for i in range(bits)], axis=0)
    missed, count = apart.copy(), 1
    while missed.mean() > 1 - FOUND:
        missed *= apart
        count += 1
    return count


def _tables(n: int, dimensions: int) -> tuple[int, int]:
    """Bits per key and number of keys for a label with ``n`` vectors."""
    bits = min(max(round(math.log2(max(n, 1) / BUCKET)), 4), MAX_KEY_BITS)
    return bits, _keys_needed(bits, dimensions)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length, without nulls, as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _encode(table: pa.Table) -> pa.Table:
    """Codes, correction factors and bucket keys of vectors of one length whose labels have equally many vectors."""
    vectors = _matrix(table.column("embedding"))
    unit = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    turned = unit @ _rotation(vectors.shape[1]).T
    signs = turned > 0
    bits, count = _tables(table.column("n_label")[0].as_py(), vectors.shape[1])
    keys = signs[:, _chosen_bits(turned.shape[1], count)[:, :bits]] @ (1 << np.arange(bits))
    added = {
        "code": pa.array([r.tobytes() for r in np.packbits(signs, axis=1)], pa.binary()),
        "factor": pa.array(np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])),
        "unit": pa.array(list(unit), pa.list_(pa.float64())),
        "keys": pa.array(list(keys), pa.list_(pa.int64())),
    }
    encoded = table.drop_columns(["embedding", "n_label"])
    for name, values in added.items():
        encoded = encoded.append_column(name, values)
    return encoded


def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode vectors of any length and label where they are."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            table = pa.table(batch.slice(start, ROWS_AT_ONCE))
            for kind in table.group_by(["size", "n_label"]).aggregate([]).to_pylist():
                alike = pc.and_(pc.equal(table["size"], kind["size"]), pc.equal(table["n_label"], kind["n_label"]))
                yield from _encode(table.filter(alike)).to_batches()


@lru_cache(maxsize=64)
def _chosen_bits(width: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(width)
    return np.array([rng.permutation(width)[:MAX_KEY_BITS] for _ in range(count)])


def _join_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; every group is named by its smallest position."""
    while True:
        x, y = groups[a], groups[b]
        apart = x != y
        if not apart.any():
            return groups
        np.minimum.at(groups, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(groups, groups[groups]):
            groups = groups[groups]


def _compare(table: pa.Table) -> pa.Table:
    """Links inside one bucket: for each vector how many there are, and one member of its group."""
    items = table.column("item").to_numpy()
    copies = table.column("copies").to_numpy()
    block = table.column("block").to_numpy()
    keys = _matrix(table.column("keys"))
    own = table.column("table")[0].as_py()
    unit = _matrix(table.column("unit"))
    turned = unit @ _rotation(unit.shape[1]).T
    width = turned.shape[1]
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), dtype=np.uint8).reshape(len(items), -1)
    codes = np.unpackbits(codes, axis=1)[:, :width]
    codes = (codes * 2.0 - 1) / math.sqrt(width)
    factor = table.column("factor").to_numpy()
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 - factor**2, 0) / (width - 1)) / factor
    links = np.zeros(len(items), dtype=np.int64)
    groups = np.arange(len(items))
    two_blocks = block.min() != block.max()
    for start in range(0, len(items), 512):
        rows = slice(start, start + 512)
        estimate = codes[rows] @ turned.T / factor[rows, None]
        a, b = np.nonzero(estimate + error[rows, None] >= SIMILAR)
        a += start
        once = a < b
        if two_blocks:
            once &= block[a] != block[b]
        a, b = a[once], b[once]
        # The exact cosine decides, and a pair counts only in the first bucket where it meets.
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= SIMILAR
        a, b = a[near], b[near]
        first = (keys[a] == keys[b]).argmax(axis=1) == own
        a, b = a[first], b[first]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        groups = _join_groups(groups, a, b)
    some = np.flatnonzero(links)
    return pa.table({"item": items[some], "links": links[some], "other": items[groups[some]]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine reaches ``SIMILAR``. Null, zero
    and non-finite vectors, those with null components and those without a label link with
    nothing; they form components of their own. Vectors of different length never link. Repeated
    rows link with each other.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    usable = F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull()
    rows = vectors.select(
        "vec_id", "label", values.alias("embedding"), F.when(usable, F.xxhash64("label", F.size("embedding"), "embedding")).alias("item")
    )
    rows = saved(rows)
    # Equal vectors are one item that counts several times.
    items = rows.where("item is not null").groupBy("item").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id")
    )
    items = saved(items.withColumn("size", F.size("embedding")))
    labels = items.groupBy("label", "size").agg(F.count(F.lit(1)).alias("n_label"))
    label = items.schema["label"].dataType.simpleString()
    encoded = items.join(labels, ["label", "size"]).select("item", "label", "size", "copies", "embedding", "n_label").mapInArrow(
        encode_batches, f"item bigint, label {label}, size int, copies bigint, code binary, factor double, unit array<double>, keys array<bigint>"
    )
    placed = saved(encoded.select("*", F.posexplode("keys").alias("table", "key")))
    bucket = ["label", "size", "table", "key"]
    # A bucket with many vectors is compared block by block, each pair of blocks in a task of its own.
    blocks = placed.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    found = saved(placed.groupBy(*bucket, "low", "high").applyInArrow(_compare, "item bigint, links bigint, other bigint"))

    degrees = found.groupBy("item").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("item").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "item")
    members = items.select("item", "vec_id", "copies").join(groups, "item", "left").join(degrees, "item", "left")
    members = members.withColumn("component", F.coalesce("component", "item"))
    least = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    members = members.join(least, "component").select("item", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.select("vec_id", "item").join(members, "item", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors in the table of embeddings."""
    return near_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
