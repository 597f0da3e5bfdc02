"""Shuffle packed arrays to join every word of a corpus against a table as large as the corpus itself.

One row per word would shuffle tens of bytes per word. Instead, each block of documents sends its distinct keys to
the shards that own them, as one compressed row per shard, and the shards respond in the same order without repeating
the keys. This costs a few bytes per word, and a hot key reaches its shard only once per block.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthline.llm.arrays import run_starts, slice_by_bytes
from worthline.llm.frames import limit_arrow_batch_size
from worthline.sources.scratch import Scratch

MESSAGE_SCHEMA = "to long, sender long, topic int, payload binary"

# Sender ID for messages that a block or shard addresses to itself. Sorts before all other senders.
SELF_TOPIC = -1

_BLOCK_BYTES = 6 << 20

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-array header: dtype, length, number of byte planes, and delta-encoding flag.
_ARRAY_HEADER = "<3sIB?"


class Message(NamedTuple):
    """A single row matching `MESSAGE_SCHEMA`."""

    to: int
    sender: int
    topic: int
    payload: bytes


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays, delta-encoding sorted integers and compressing each byte plane separately."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    headers, chunks = [bytes([len(arrays)])], []
    for array in arrays:
        bits = np.ascontiguousarray(array).view(f"<u{array.itemsize}")
        is_delta = bool((bits[1:] >= bits[:-1]).all())
        if is_delta:
            bits = np.concatenate([bits[:1], bits[1:] - bits[:-1]])
        num_planes = (int(bits.max(initial=0)).bit_length() + 7) // 8
        headers.append(
            struct.pack(
                _ARRAY_HEADER,
                array.dtype.str.encode(),
                len(array),
                num_planes,
                is_delta,
            )
        )
        for plane in bits.view(np.uint8).reshape(-1, array.itemsize).T[:num_planes]:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*headers, *chunks, compressor.flush()])


def unpack_arrays(payload: bytes) -> list[np.ndarray]:
    """Deserialize a payload produced by `pack_arrays`."""
    offset = 1 + payload[0] * struct.calcsize(_ARRAY_HEADER)
    buffer = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(payload[offset:]),
        np.uint8,
    )
    arrays = []
    for dtype, length, num_planes, is_delta in struct.iter_unpack(
        _ARRAY_HEADER, payload[1:offset]
    ):
        bits = np.zeros(length, f"<u{np.dtype(dtype).itemsize}")
        for plane in bits.view(np.uint8).reshape(-1, bits.itemsize).T[:num_planes]:
            plane[:], buffer = buffer[:length], buffer[length:]
        arrays.append((bits.cumsum(dtype=bits.dtype) if is_delta else bits).view(dtype))
    return arrays


def by_shard(shard_ids: np.ndarray) -> dict[int, np.ndarray]:
    """Group array indices by shard ID, preserving order within each shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    group_starts = run_starts(shard_ids[order])
    return dict(
        zip(shard_ids[order[group_starts]].tolist(), np.split(order, group_starts[1:]))
    )


def shard_count(spark: SparkSession, total_size: int, size_per_shard: int) -> int:
    """Return a shard count that respects `size_per_shard` and is at least the shuffle partition count (up to 64)."""
    return max(
        -(-total_size // size_per_shard),
        min(int(spark.conf.get("spark.sql.shuffle.partitions")), 64),
    )


def stage_blocks(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Stage `df` as numbered blocks of a few megabytes: self-addressed messages with `rows` and `bytes` columns.

    Responses refer to positions within a block, so blocks are materialized to keep them stable across task retries.
    """

    def serialize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_batch(batch)
        yield sink.getvalue().to_pybytes(), len(batch), batch.nbytes

    blocks_df = map_batches(
        df, serialize_batch, "payload binary, rows long, bytes long"
    )
    messages_df = blocks_df.withColumns(
        {
            "to": F.monotonically_increasing_id(),
            "sender": F.lit(SELF_TOPIC),
            "topic": F.lit(0),
        }
    )
    return stage_payloads(messages_df, scratch.new_path())


def read_block_rows(block: Message) -> pa.RecordBatch:
    """Deserialize a block's payload into a record batch."""
    return pa.ipc.open_stream(block.payload).read_next_batch()


def stage_payloads(df: DataFrame, path: str) -> DataFrame:
    """Write multi-megabyte rows and read them back, with options that stop Parquet buffering 100 rows at a time."""
    options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame,
    handler: Callable[[pa.RecordBatch], Iterable],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `handler` to `df` in batches of a few megabytes. The handler yields tuples or record batches."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch, _BLOCK_BYTES):
                yield from _to_record_batches(handler(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def emit_requests(
    blocks_df: DataFrame, request_fn: Callable[[Message], Iterable[Message]]
) -> DataFrame:
    """Return the request messages that `request_fn` generates for each block."""
    return map_batches(
        blocks_df.select(*Message._fields),
        lambda batch: (
            msg for block in _iter_messages(batch) for msg in request_fn(block)
        ),
    )


def deliver(
    messages_df: DataFrame,
    handler: Callable[[list[Message]], Iterable],
    schema: StructType | str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `handler` to each recipient's messages, sorted by topic and sender. The handler yields tuples or batches."""
    arrow_schema = _resolve_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        messages = sorted(
            _iter_messages(group), key=lambda msg: (msg.topic, msg.sender)
        )
        return pa.Table.from_batches(
            _to_record_batches(handler(messages), arrow_schema), arrow_schema
        )

    return (
        messages_df.select(*Message._fields)
        .groupBy("to")
        .applyInArrow(process_group, schema)
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_CLEANUP_SETTING, previous_value)


def _resolve_arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _iter_messages(batch: pa.Table | pa.RecordBatch) -> Iterator[Message]:
    return map(Message, *(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    outputs: Iterable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = []
    for output in outputs:
        if isinstance(output, pa.RecordBatch):
            yield output.cast(schema)
        else:
            rows.append(output)
    if rows:
        yield pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*rows), schema.types)
            ],
            schema=schema,
        )
