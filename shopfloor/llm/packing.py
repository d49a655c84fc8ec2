"""Pack documents into sequences of a fixed length with a steady mix of sources.

Each source is a queue of documents, and deficit round-robin serves the queues:
in every round a source may send as many more tokens as its part of a window,
and sends its next packet once its unused allowance covers it. What it could not
use yet carries over to the next round. So a packet's round follows from the
tokens before it in its queue alone, the deficits need no state handed from one
window or partition to the next, and running sums place everything in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.ordered import running_aggregate
from shopfloor.llm import text_arrays as ta
from shopfloor.llm.token_ids import word_tokenizer
from shopfloor.session import new_work_dir

ROUNDS_PER_TASK = 4096


def token_table(documents: DataFrame, definition: bytes, end_id: int, path: str) -> DataFrame:
    """Write and return doc_id, source, n_tokens and ids of every document.

    ``ids`` holds little-endian unsigned 32-bit numbers: the text's tokens, then ``end_id``.
    """
    def encode(batches):
        tokenizer = word_tokenizer(definition, lower=True)
        for block in ta.text_blocks(batches, "text"):
            ids, counts = tokenizer(*ta.text_bytes(block.column(2)))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(np.diff(bounds)), rows.cast(pa.binary())],
                                             ["doc_id", "source", "n_tokens", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    schema = f"doc_id {id_type}, source string, n_tokens long, ids binary"
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.schema(schema).parquet(path)


def _tail_starts(total: int, window: int) -> list[int]:
    """Where sequences begin in the rest after the last full window: the rest is cut into
    powers of two, largest first, none of which needs padding."""
    at, starts = total - total % window, []
    for power in reversed(range(window.bit_length())):
        if total % window >> power & 1:
            starts.append(at)
            at += 1 << power
    return starts


def pack_documents(documents: DataFrame, definition: bytes, end_id: int, window: int = 4096, packet: int = 1024,
                   weights: Mapping[str, float] | None = None) -> DataFrame:
    """Pieces of documents and where they stand in sequences of ``window`` tokens.

    ``documents`` needs doc_id (an integer, unique, not null), text and source; other
    columns are ignored. ``definition`` is a tokenizer's JSON file. A null text is
    empty, so its document is ``end_id`` alone; a null source counts as ''. Every
    window holds the sources in proportion to ``weights`` (positive; 1 where a
    source has none), or to their tokens in the corpus without them, give or take a
    packet each; once a queue is empty the others share its part. Queues run in
    order of doc_id. Documents are cut every ``packet`` tokens, and where a sequence
    ends. ``window`` is a power of two. All sequences are full, but for the rest at
    the very end, which forms shorter ones whose lengths are powers of two.

    Returns doc_id, start (the document's tokens before the piece), length, ids
    (unsigned 32-bit little-endian), doc_tokens, sequence_id and offset in the sequence.
    """
    if window & (window - 1) or min((weights or {"": 1.0}).values()) <= 0:
        raise ValueError("window must be a power of two and all weights positive")
    spark = documents.sparkSession
    tokens = token_table(documents, definition, end_id, f"{new_work_dir(spark, 'packing')}/tokens")
    sizes = tokens.select("doc_id", "source", "n_tokens")
    given = F.lit(None) if not weights else F.coalesce(
        F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")].cast("double"), F.lit(1.0))
    sources = sizes.groupBy("source").agg(F.sum("n_tokens").alias("_size")).withColumn("_weight", F.coalesce(given, F.col("_size")))
    total, weight = sources.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.sum("_weight").cast("double")).first()

    queued = running_aggregate(sizes, ["source"], "doc_id", F.col("n_tokens"), "_until").join(sources, "source")
    packets = queued.select(
        "doc_id", "source", "n_tokens", "_weight", (F.col("_until") - F.col("n_tokens")).alias("_before"),
        F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(packet))).alias("_from"),
    ).withColumn("_length", F.least(F.lit(packet), F.col("n_tokens") - F.col("_from")))
    sent = F.col("_before") + F.col("_from") + F.col("_length")
    rounds = packets.withColumns({"_sent": sent, "_round": F.ceil(sent / (F.col("_weight") * (window / (weight or 1))))})
    placed = running_aggregate(rounds, [], "_round", F.col("_length"), "_end", width=ROUNDS_PER_TASK,
                               tie_order=[F.col("source"), F.col("_sent")])

    full, tail = total // window, _tail_starts(total, window)
    starts = F.array(*[F.lit(t) for t in tail]).cast("array<bigint>")

    def sequence_of(place: Column) -> Column:
        return F.when(place < full * window, F.floor(place / window)).otherwise(full - 1 + F.size(F.filter(starts, lambda t: t <= place)))

    def start_of(sequence: Column) -> Column:
        return F.when(sequence < full, sequence * window).otherwise(F.get(starts, (sequence - full).cast("int")))

    begin = F.col("_end") - F.col("_length")
    cut = (
        placed.withColumn("_begin", begin)
        .withColumn("sequence_id", F.explode(F.sequence(sequence_of(F.col("_begin")), sequence_of(F.col("_end") - 1))))
        .withColumn("_start", start_of(F.col("sequence_id")))
        .withColumn("_at", F.greatest("_begin", "_start"))
        .withColumn("_stop", F.least("_end", F.coalesce(start_of(F.col("sequence_id") + 1), F.lit(total))))
    )
    piece = F.struct((F.col("_from") + F.col("_at") - F.col("_begin")).alias("start"), (F.col("_stop") - F.col("_at")).alias("length"),
                     F.col("sequence_id").cast("long").alias("sequence_id"), (F.col("_at") - F.col("_start")).alias("offset"))
    by_document = cut.groupBy("doc_id").agg(F.collect_list(piece).alias("_pieces"))
    pieces = F.expr("transform(_pieces, p -> struct(p.start, p.length, substring(ids, int(4 * p.start + 1), int(4 * p.length)) as ids,"
                         " n_tokens as doc_tokens, p.sequence_id, p.offset))")
    return tokens.join(by_document, "doc_id").select("doc_id", F.inline(pieces))
