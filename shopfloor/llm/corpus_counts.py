"""Exact corpus-wide counts of what texts hold, such as word runs.

Texts are dealt into blocks by doc_id. Each block's distinct items go, with their
counts, to partitions by hash, are added up there, and the totals return to the
block. A block names an item once however often it occurs there, so common items
burden no partition, and no table of counts is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES, PART_BYTES = 1 << 21, 1 << 23

Items = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
Finish = Callable[[pa.RecordBatch, np.ndarray], pa.Table]


def _batch(block: pa.Table) -> pa.RecordBatch:
    """A block's rows, from the packets that ``_wrap`` made of them or as they are."""
    if block.schema.names == ["block", "packet"]:
        block = pa.concat_tables(pa.ipc.open_stream(packet.as_buffer()).read_all() for packet in block["packet"])
    return block.combine_chunks().to_batches()[0]


def _wrap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map function: each batch's rows of one block as a compressed packet."""
    packing = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in filter(len, batches):
        rows = batch.sort_by("block")
        blocks = rows.column("block").to_numpy()
        cut = np.append(np.flatnonzero(np.diff(blocks, prepend=-1)), len(blocks))
        packets = []
        for i, j in zip(cut[:-1], cut[1:]):
            packet = pa.BufferOutputStream()
            with pa.ipc.new_stream(packet, rows.schema, options=packing) as stream:
                stream.write_batch(rows.slice(i, j - i))
            packets.append(packet.getvalue().to_pybytes())
        yield pa.record_batch({"block": pa.array(blocks[cut[:-1]]), "packet": pa.array(packets, pa.binary())})


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all first bytes together, then all second ones; so
    the high bytes of small numbers take next to no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restore(data: pa.Scalar) -> np.ndarray:
    """The numbers that ``squeeze`` made into bytes, unsigned."""
    data = data.as_py()
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _pack(items: Items, bits: int):
    """Arrow group function: a block's texts -> its items and their counts by partition."""
    def run(block: pa.Table) -> pa.Table:
        hashes, counts = items(_batch(block))
        part = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        cut = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        spans = list(zip(cut[:-1], cut[1:]))
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(spans), pa.int64()), "part": pa.array(part[cut[:-1]]),
            "items": pa.array([squeeze(np.diff(hashes[i:j], prepend=np.uint64(0))) for i, j in spans], pa.binary()),
            "counts": pa.array([squeeze(counts[i:j].astype(np.uint64)) for i, j in spans], pa.binary())})
    return run


def _add_up(pieces: pa.Table) -> pa.Table:
    items = [np.cumsum(restore(v), dtype=np.uint64) for v in pieces["items"]]
    _, kind = np.unique(np.concatenate(items), return_inverse=True)
    totals = np.bincount(kind, np.concatenate([restore(v) for v in pieces["counts"]])).astype(np.uint64)[kind]
    cut = np.cumsum([0, *map(len, items)])
    return pa.table({"block": pieces["block"], "part": pieces["part"],
                     "totals": pa.array([squeeze(totals[i:j]) for i, j in zip(cut[:-1], cut[1:])], pa.binary())})


def _return(finish: Finish):
    def run(block: pa.Table, pieces: pa.Table) -> pa.Table:
        totals = [restore(v) for v in pieces.sort_by("part")["totals"]]
        return finish(_batch(block), np.concatenate(totals).astype(np.int64))
    return run


def with_corpus_counts(documents: DataFrame, items: Items, finish: Finish, schema: str,
                       block_bytes: int = BLOCK_BYTES, compress: bool = False) -> DataFrame:
    """What ``finish`` makes of every block of documents and its items' counts.

    ``items`` takes a block and gives its distinct items as 64-bit hashes in rising
    order, at least one, and how often each counts there. ``finish`` takes the same block, in any
    row order, and the counts of the same items over all documents. ``documents``
    needs doc_id (unique, not null) and text; blocks have its columns, then ``block``.

    Blocks hold about ``block_bytes`` of text. Larger ones name fewer items twice, so
    less is exchanged, but take more memory. With ``compress`` texts are packed
    tightly on their way to their blocks.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = documents.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // block_bytes + 1)))
    if compress:
        dealt = dealt.mapInArrow(_wrap, "block long, packet binary")
    bits = max((size // PART_BYTES).bit_length(), 1)
    totals = (
        dealt.groupBy("block").applyInArrow(_pack(items, bits), "block long, part long, items binary, counts binary")
        .groupBy("part").applyInArrow(_add_up, "block long, part long, totals binary")
    )
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_return(finish), schema)
