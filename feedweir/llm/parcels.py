"""Shuffle per-token records as parcels: one compressed columnar payload per batch and target shard.

As individual Spark rows, such small records would be several times larger than the source text.
A record's shard must depend only on the record itself, so that a retried task sends the same
records to each shard regardless of how its input is batched.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from feedweir.llm.batches import combine_hashes, run_starts

PARCEL_SCHEMA = "shard int, kind int, parcel binary"

_RECORDS_AT_ONCE = 500_000

Columns = Sequence[np.ndarray]


class RecordKind:
    """A record schema, given as NumPy column dtypes. Shards read kinds in ascending id order."""

    def __init__(self, kind_id: int, *dtypes: str):
        self.number = kind_id
        self.types = [np.dtype(name) for name in dtypes]

    def empty(self) -> Columns:
        return [np.empty(0, dtype) for dtype in self.types]

    def pack(self, columns: Columns) -> bytes:
        typed = (
            column.astype(dtype, copy=False)
            for column, dtype in zip(columns, self.types)
        )
        return zstandard.compress(b"".join(column.tobytes() for column in typed), 1)

    def unpack(self, payload: bytes) -> Columns:
        data = zstandard.decompress(payload)
        widths = [dtype.itemsize for dtype in self.types]
        count = len(data) // sum(widths)
        offsets = (count * sum(widths[:i]) for i in range(len(widths)))
        return [
            np.frombuffer(data, dtype, count, offset)
            for dtype, offset in zip(self.types, offsets)
        ]

    def send(
        self, keys: np.ndarray, n_shards: int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Hash-partition records by 64-bit key into one parcel per shard, preserving order."""
        key_hashes = combine_hashes(keys.astype(np.uint64), np.uint64(0)) >> np.uint64(
            32
        )
        shard_ids = (key_hashes % np.uint64(n_shards)).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        starts = run_starts(shard_ids[order])
        parts = zip(*[np.split(column[order], starts)[1:] for column in columns])
        return pa.record_batch(
            {
                "shard": shard_ids[order[starts]].astype(np.int32),
                "kind": np.full(len(starts), self.number, np.int32),
                "parcel": pa.array([self.pack(part) for part in parts], pa.binary()),
            }
        )


class CompactRecordKind(RecordKind):
    """A record kind optimized for 64-bit columns that mostly hold small values.

    The three low bytes are compressed as separate byte planes, followed by the few overflowing
    values at full width.
    """

    _LONG = 2**24 - 1

    def pack(self, columns: Columns) -> bytes:
        parts = [len(columns[0]).to_bytes(8, "little")]
        for column, dtype in zip(columns, self.types):
            values = column.astype(dtype, copy=False).view(np.uint64)
            clamped = np.minimum(values, np.uint64(self._LONG)).astype(np.uint32)
            parts += [
                (clamped >> shift).astype(np.uint8).tobytes() for shift in (0, 8, 16)
            ]
            parts.append(values[clamped == self._LONG].tobytes())
        compressor = zstandard.ZstdCompressor(1).compressobj(sum(map(len, parts)))
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        blocks = [
            compressor.compress(part) + compressor.flush(flush_mode) for part in parts
        ]
        return b"".join([*blocks, compressor.flush()])

    def unpack(self, payload: bytes) -> Columns:
        data = zstandard.decompress(payload)
        count = int.from_bytes(data[:8], "little")
        offset = 8
        columns = []
        for dtype in self.types:
            planes = np.frombuffer(data, np.uint8, 3 * count, offset).reshape(3, count)
            low, middle, high = planes.astype(np.uint32)
            values = (low | middle << 8 | high << 16).astype(np.uint64)
            overflow = np.flatnonzero(values == self._LONG)
            values[overflow] = np.frombuffer(
                data, np.uint64, len(overflow), offset + 3 * count
            )
            columns.append(values.view(dtype))
            offset += 3 * count + 8 * len(overflow)
        return columns


def partition_by_shard(parcels: DataFrame, n_shards: int) -> DataFrame:
    """Repartition parcels into one partition per shard, sorted by ``kind``."""
    return parcels.repartitionById(n_shards, "shard").sortWithinPartitions("kind")


def unpack_records(
    batches: Iterable[pa.RecordBatch], *kinds: RecordKind
) -> Iterator[tuple[RecordKind, Columns]]:
    """Deserialize a shard's records and yield them in bounded chunks of a single kind."""
    kinds_by_id = {kind.number: kind for kind in kinds}
    buffer, current_kind, count = [], None, 0
    for batch in batches:
        for kind_id, payload in zip(batch["kind"].to_pylist(), batch["parcel"]):
            if buffer and (
                kinds_by_id[kind_id] is not current_kind or count >= _RECORDS_AT_ONCE
            ):
                yield current_kind, concat_records(buffer)
                buffer, count = [], 0
            current_kind = kinds_by_id[kind_id]
            buffer.append(current_kind.unpack(payload.as_py()))
            count += len(buffer[-1][0])
    if buffer:
        yield current_kind, concat_records(buffer)


def concat_records(chunks: Iterable[Columns]) -> Columns:
    """Concatenate chunks of records column by column."""
    return [np.concatenate(column) for column in zip(*chunks)]
