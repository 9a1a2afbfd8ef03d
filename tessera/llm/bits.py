"""Fixed-size bit tables that summarise hashes of a whole corpus and travel to every task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import mixed

SEGMENT_BITS = 16
# Segments are chosen by the leading bits of a hash; each is built in one task.


class BitTable:
    """A Bloom filter whose probes for one hash lie in one segment."""

    def __init__(self, words: np.ndarray, log2_bits: int, probes: int):
        self.words, self.log2_bits, self.probes = words, log2_bits, probes

    @staticmethod
    def positions(hashes: np.ndarray, log2_bits: int, probe: int) -> np.ndarray:
        """Bit position within the whole table."""
        segment = hashes >> np.uint64(64 - (log2_bits - SEGMENT_BITS))
        turned = (hashes * np.uint64(2 * probe + 1)) ^ (hashes >> np.uint64(17 + 5 * probe))
        return (segment << np.uint64(SEGMENT_BITS)) | ((turned >> np.uint64(7)) & np.uint64((1 << SEGMENT_BITS) - 1))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash was inserted; now and then true for one that was not."""
        found = np.ones(len(hashes), dtype=bool)
        left = np.arange(len(hashes))
        for probe in range(self.probes):
            at = self.positions(hashes[left], self.log2_bits, probe)
            hit = (self.words[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
            found[left[~hit]] = False
            left = left[hit]
        return found


def build_tables(
    hashes: DataFrame, log2_bits: int, probes: int, choose: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]]
) -> dict[str, BitTable]:
    """One table for each entry of ``choose`` from ``hashes`` (hash bigint, n bigint).

    ``choose[name](values, counts)`` picks from some of the distinct hashes those that the table
    holds. Only the finished segments reach the driver, ``2**log2_bits / 8`` bytes in
    all for each table.
    """
    names = list(choose)
    base = log2_bits - SEGMENT_BITS
    # Dealt out by segment, rows meet their equals without moving again.
    dealt = hashes.select("hash", "n", F.shiftrightunsigned("hash", 64 - base).cast("int").alias("segment")).repartition("segment")
    summed = dealt.groupBy("segment", "hash").agg(F.sum("n").alias("n"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {name: np.zeros(1 << SEGMENT_BITS, dtype=bool) for name in names}
        for batch in batches:
            segment = batch.column("segment").slice(0, 1)
            values, counts = batch.column("hash").to_numpy().view(np.uint64), batch.column("n").to_numpy()
            for name in names:
                _insert(bits[name], choose[name](values, counts), log2_bits, probes)
        packed = [pa.array([np.packbits(bits[name], bitorder="little").tobytes()], pa.binary()) for name in names]
        yield pa.RecordBatch.from_arrays([segment, *packed], ["segment", *names])

    schema = "segment int, " + ", ".join(f"`{n}` binary" for n in names)
    return _collected(summed.groupBy("segment").applyInArrow(build, schema), names, log2_bits, probes)


def _insert(bits: np.ndarray, hashes: np.ndarray, log2_bits: int, probes: int) -> None:
    """Set the bits of ``hashes``, all of one segment, in that segment's ``bits``."""
    for probe in range(probes):
        bits[(BitTable.positions(hashes, log2_bits, probe) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)] = True


def _collected(built: DataFrame, names: list[str], log2_bits: int, probes: int) -> dict[str, BitTable]:
    tables = {n: np.zeros((1 << log2_bits) // 8, dtype=np.uint8) for n in names}
    size = (1 << SEGMENT_BITS) // 8
    for row in built.collect():
        for name in names:
            tables[name][row["segment"] * size : (row["segment"] + 1) * size] = np.frombuffer(row[name], dtype=np.uint8)
    return {n: BitTable(t, log2_bits, probes) for n, t in tables.items()}


def shortened(hashes: np.ndarray, log2_bits: int) -> np.ndarray:
    """``hashes`` as the table of ``build_shared_table`` knows them: by their segment and 31 more bits."""
    rest = np.uint64(64 - (log2_bits - SEGMENT_BITS))
    return (hashes >> rest << rest) | (mixed(hashes & np.uint64((1 << 31) - 1)) >> (np.uint64(64) - rest))


def packed_hashes(hashes: np.ndarray, marked: np.ndarray, log2_bits: int) -> pa.RecordBatch:
    """``hashes`` as rows (segment, hashes) for ``build_shared_table``, four bytes for each with its mark.

    Of equal ones two are enough, a marked one among them if there is any.
    """
    segments = hashes >> np.uint64(64 - (log2_bits - SEGMENT_BITS))
    values = np.sort((segments << np.uint64(32)) | ((hashes & np.uint64((1 << 31) - 1)) << np.uint64(1)) | marked.astype(np.uint64))
    change = values[1:] >> np.uint64(1) != values[:-1] >> np.uint64(1)
    ends = np.ones((2, len(values)), dtype=bool)
    ends[0, 1:], ends[1, :-1] = change, change
    values = values[ends.any(axis=0)]
    found, first = np.unique(values >> np.uint64(32), return_index=True)
    parts = np.split(values.astype(np.uint32), first[1:]) if len(found) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)), pa.array([part.tobytes() for part in parts], pa.binary())], ["segment", "hashes"]
    )


def build_shared_table(packed: DataFrame, log2_bits: int, probes: int) -> BitTable:
    """The table of all hashes that occur at least twice and are marked at least once.

    ``packed`` has the rows of ``packed_hashes``. Ask the table for ``shortened`` hashes.
    """

    def build(table: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([np.frombuffer(part.as_py(), dtype=np.uint32) for part in table.column("hashes")]))
        last = np.flatnonzero(np.append(values[1:] >> 1 != values[:-1] >> 1, True))
        kept = values[last[(np.diff(last, prepend=-1) > 1) & (values[last] & 1 == 1)]] >> 1
        segment = np.uint64(table.column("segment")[0].as_py()) << np.uint64(64 - (log2_bits - SEGMENT_BITS))
        bits = np.zeros(1 << SEGMENT_BITS, dtype=bool)
        _insert(bits, shortened(segment | kept.astype(np.uint64), log2_bits), log2_bits, probes)
        packed_bits = pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())
        return pa.table({"segment": table.column("segment").slice(0, 1), "shared": packed_bits})

    built = packed.groupBy("segment").applyInArrow(build, "segment int, shared binary")
    return _collected(built, ["shared"], log2_bits, probes)["shared"]
