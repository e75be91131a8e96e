"""Shuffle matrices of mostly small 64-bit integers as compressed packets, which are far smaller than Spark rows.

Each matrix column belongs to one shard. Partitioning a matrix directly into millions of shards would produce
single-column packets. Instead, as in a radix sort, columns are first shuffled to a shard range, merged with
columns from other tasks and partitioned again. This keeps packets large, at the cost of O(log n) shuffles.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PACKET_SCHEMA = "label long, shard long, parcel binary"

# Maximum number of packets that one matrix is split into.
FAN_OUT = 512

# Target number of columns that a task unpacks and processes per batch.
COLUMNS_AT_ONCE = 2**19

# Sentinel for a value that doesn't fit in three bytes. The full value is stored at the end of the payload.
ESCAPE = 2**24 - 1


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan. `spans` holds the number of shards per range at each hop; the last is always 1."""

    spans: tuple[int, ...]

    @classmethod
    def to(cls, num_shards: int) -> "Route":
        """Plan a route to `num_shards` shards using the fewest hops, each with roughly the same fan-out."""
        hops = max(1, math.ceil(math.log(num_shards, FAN_OUT)))
        fan_out = math.ceil(num_shards ** (1 / hops))
        return cls(
            tuple(fan_out**remaining_hops for remaining_hops in reversed(range(hops)))
        )

    def send(
        self, rows: Sequence[np.ndarray], shards: np.ndarray, label: int
    ) -> pa.RecordBatch:
        """Build the first-hop packets for a non-empty matrix. Matrices sharing a `label` must have equal height."""
        return _partition_into_packets(rows, shards, self.spans[0], label)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Forward packets through the remaining hops until each contains only the columns of its `shard`."""
        for span, next_span in pairwise(self.spans):
            packets = _forward_packets(packets, span, next_span)
        return packets


def shuffle_packets(packets: DataFrame) -> DataFrame:
    """Cluster packets by shard and label for `read_packet_groups`. Spark may split a skewed shard across tasks."""
    return packets.hint("rebalance", "shard").sortWithinPartitions("shard", "label")


def read_packet_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """Yield `(label, shard, matrices)` for each group from `shuffle_packets`. The matrices are bounded in size."""
    for (label, shard), group in groupby(iter_rows(batches), itemgetter(0, 1)):
        yield label, shard, unpack_in_batches(
            map(itemgetter(2), group), COLUMNS_AT_ONCE
        )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def pack(rows: Sequence[np.ndarray]) -> bytes:
    """Delta-encode sorted rows, then compress each row by byte plane, since the bytes within a plane are similar."""
    rows = np.array(rows, np.int64)
    is_sorted = (rows[:, 1:] >= rows[:, :-1]).all(axis=1)
    rows[is_sorted, 1:] = np.diff(rows[is_sorted])
    clipped = np.minimum(rows.view(np.uint64), ESCAPE).astype("<u4")
    compressor = zstandard.ZstdCompressor(1).compressobj()
    blocks = []
    for row in clipped.view(np.uint8).reshape(len(rows), -1, 4):
        for plane in row.T[:3]:
            blocks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    blocks += [
        compressor.compress(rows[clipped == ESCAPE].tobytes()),
        compressor.flush(),
    ]
    return b"".join(
        [np.array(rows.shape, "<u4").tobytes(), is_sorted.tobytes(), *blocks]
    )


def unpack(parcel: bytes) -> np.ndarray:
    height, width = np.frombuffer(parcel, "<u4", 2).tolist()
    is_sorted = np.frombuffer(parcel, bool, height, 8)
    payload = (
        zstandard.ZstdDecompressor().decompressobj().decompress(parcel[8 + height :])
    )
    planes = (
        np.frombuffer(payload, np.uint8, 3 * height * width)
        .reshape(height, 3, width)
        .astype(np.uint32)
    )
    rows = (planes[:, 0] | planes[:, 1] << 8 | planes[:, 2] << 16).astype(np.int64)
    rows[rows == ESCAPE] = np.frombuffer(payload, np.int64, offset=planes.size)
    rows[is_sorted] = np.cumsum(rows[is_sorted], axis=1)
    return rows


def unpack_in_batches(packets: Iterable[bytes], size: int) -> Iterator[np.ndarray]:
    """Unpack packets and concatenate them into matrices of roughly `size` columns."""
    matrices = map(unpack, packets)

    def fill_batch(parts: list[np.ndarray]) -> np.ndarray:
        num_columns = parts[0].shape[1]
        while num_columns < size and (matrix := next(matrices, None)) is not None:
            parts.append(matrix)
            num_columns += matrix.shape[1]
        return np.hstack(parts)

    # The parts are freed before the caller processes the concatenated copy.
    return (fill_batch([first]) for first in matrices)


def _forward_packets(packets: DataFrame, span: int, next_span: int) -> DataFrame:
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, range_id, matrices in read_packet_groups(batches):
            for matrix in matrices:
                # Sort by the first row so that it can be delta-encoded again.
                *rows, shard_offsets = matrix[:, np.argsort(matrix[0], stable=True)]
                yield _partition_into_packets(
                    rows, range_id * span + shard_offsets, next_span, label
                )

    return shuffle_packets(packets).mapInArrow(forward, PACKET_SCHEMA)


def _partition_into_packets(
    rows: Sequence[np.ndarray], shards: np.ndarray, span: int, label: int
) -> pa.RecordBatch:
    """Build one packet per range of `span` shards, keeping column order. If `span > 1`, append a shard offset row."""
    if span > 1:
        rows, shards = [*rows, shards % span], shards // span
    min_shard = shards.min()
    buckets = shards - min_shard
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), stable=True)
    sizes = np.bincount(buckets)
    split_rows = (
        np.split(row[order], np.cumsum(sizes[sizes > 0])[:-1]) for row in rows
    )
    packets = [pack(packet_rows) for packet_rows in zip(*split_rows)]
    columns = [[label] * len(packets), min_shard + np.flatnonzero(sizes), packets]
    return pa.record_batch(columns, ["label", "shard", "parcel"])
