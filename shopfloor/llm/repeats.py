"""Find every window of a given length that stands in the corpus more than once.

Shuffling a row for each window would move the corpus many times over. So each
window first names an anchor: the smallest hash among the short grams inside
it. Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so there are few anchors to compare. Only windows under an anchor that
repeats are then compared as a whole, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopfloor.llm import text_arrays as ta

NONE = np.zeros(0, np.uint64)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block as words: their hashes, and each row's first (plus the end)."""
    return ta.word_hashes(data, bounds)


def single_bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block as bytes: a value for each, and each row's first (plus the end)."""
    return ta.byte_values(data), bounds


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values the place of the smallest, the first if tied."""
    best, place, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        later = best[step:] < best[:-step]
        place = np.where(later, place[step:], place[:-step])
        best = np.where(later, best[step:], best[:-step])
        span += step
    return place


def anchored_windows(items: np.ndarray, first_item: np.ndarray, length: int, gram: int):
    """All windows of a block: starts, index of each row's first window (plus the
    end), place of the anchor and its hash, and the items' running hash."""
    sums = ta.prefix_hashes(items)
    grams, first_gram = ta.window_starts(first_item, gram)
    hashes = ta.span_hashes(sums, grams, grams + gram)
    inside, first_window = ta.window_starts(first_gram, length - gram + 1)
    if not len(inside):
        return inside, first_window, inside, hashes[:0], sums
    place = _smallest(hashes, length - gram + 1)[inside]
    return grams[inside], first_window, place, hashes[place], sums


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def anchor_rows(split, length: int, gram: int, common: np.ndarray = NONE):
    """Arrow function: doc_id, text -> doc_id, anchor, places (how often in the
    document), common (whether the anchor is among ``common``)."""
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            items, first_item = split(*ta.text_bytes(block.column(1)))
            _, first, place, anchor, _ = anchored_windows(items, first_item, length, gram)
            new = np.diff(place, prepend=-1) != 0
            new[first[:-1][first[:-1] < len(place)]] = True
            row = np.searchsorted(first, np.flatnonzero(new), "right") - 1
            key = ta.mix(anchor[new] + row.astype(np.uint64))
            _, at, places = np.unique(key, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(row[at])), _signed(anchor[new][at]), pa.array(places.astype(np.int32)),
                 pa.array(np.isin(anchor[new][at], common))], ["doc_id", "anchor", "places", "common"])
    return run


def window_rows(split, length: int, gram: int, common: np.ndarray = NONE):
    """Arrow function: doc_id, text, anchors -> doc_id, window (its hash), start,
    common (as for anchors), for the windows under the given anchors."""
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            items, first_item = split(*ta.text_bytes(block.column(1)))
            starts, first, _, anchor, sums = anchored_windows(items, first_item, length, gram)
            row = np.repeat(np.arange(block.num_rows), np.diff(first))
            lists = block.column(2)
            wanted = lists.flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            chosen = np.isin(ta.mix(anchor + row.astype(np.uint64)), ta.mix(wanted + owner.astype(np.uint64)))
            starts, row, anchor = starts[chosen], row[chosen], anchor[chosen]
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(row)), _signed(ta.span_hashes(sums, starts, starts + length)),
                 pa.array((starts - first_item[row]).astype(np.int32)), pa.array(np.isin(anchor, common))],
                ["doc_id", "window", "start", "common"])
    return run


def phrase_rows(split, length: int, gram: int, common: np.ndarray = NONE):
    """Arrow function: doc_id, text -> one row per phrase: the stretch of items that
    neighbouring windows with one anchor place cover.

    Gives doc_id, anchor, phrase (hash of its content), start of its first window,
    windows (how many), common (whether the anchor is among ``common``)."""
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            items, first_item = split(*ta.text_bytes(block.column(1)))
            starts, first, place, anchor, sums = anchored_windows(items, first_item, length, gram)
            new = np.diff(place, prepend=-1) != 0
            new[first[:-1][first[:-1] < len(place)]] = True
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(place)) - 1 if len(begin) else begin
            row = np.searchsorted(first, begin, "right") - 1
            phrase = ta.span_hashes(sums, starts[begin], starts[end] + length)
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(row)), _signed(anchor[begin]), _signed(phrase),
                 pa.array((starts[begin] - first_item[row]).astype(np.int32)), pa.array((end - begin + 1).astype(np.int32)),
                 pa.array(np.isin(anchor[begin], common))], ["doc_id", "anchor", "phrase", "start", "windows", "common"])
    return run


def phrase_windows(split, length: int):
    """Arrow function: doc_id, text, phrases (start, windows, many, common) -> doc_id,
    window (its hash), start, many, common, for every window of the given phrases."""
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            items, first_item = split(*ta.text_bytes(block.column(1)))
            sums, lists = ta.prefix_hashes(items), block.column(2)
            start, windows, many, common = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten()[:4])
            row = np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            of = np.repeat(np.arange(len(start)), windows)
            at = start[of] + np.arange(len(of)) - (np.cumsum(windows) - windows)[of]
            places = first_item[row[of]] + at
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(row[of])), _signed(ta.span_hashes(sums, places, places + length)),
                 pa.array(at.astype(np.int32)), pa.array(many[of]), pa.array(common[of])],
                ["doc_id", "window", "start", "many", "common"])
    return run


def common_anchors(documents, split, length: int, gram: int, sample_rows: int = 1000) -> np.ndarray:
    """Anchors found in at least 1 % of a sample of about ``sample_rows`` documents.

    They only steer how rows are dealt to tasks, never what is found. There are at
    most a hundred times as many as a document has anchors.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    every = max(documents.count() // sample_rows, 1)
    sample = documents.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = sample.mapInArrow(anchor_rows(split, length, gram), f"doc_id {id_type}, anchor long, places int, common boolean")
    often = rows.groupBy("anchor").count().where(F.col("count") >= max(sample_rows // 100, 2)).collect()
    return np.array(sorted(r.anchor for r in often), np.int64).view(np.uint64)


def salt_common(salts: int = 256):
    """A salt that spreads rows marked ``common`` over tasks; 0 for all others."""
    return F.when(F.col("common"), 1 + F.pmod(F.xxhash64("doc_id"), F.lit(salts))).otherwise(0).alias("salt")


def first_copies(documents):
    """For every document whether a smaller id has exactly the same text (copy), and how many share it."""
    content = documents.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"))
    groups = content.groupBy("content").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))
    return content.join(groups, "content").select("doc_id", (F.col("doc_id") > F.col("first_doc")).alias("copy"), "copies")


def with_copies(documents):
    """doc_id, text and the columns of ``first_copies``, dealt by doc_id: one exchange
    of the texts that all later steps share."""
    texts = documents.select("doc_id", "text").where("doc_id is not null").repartition("doc_id")
    return texts.join(first_copies(documents), "doc_id")
