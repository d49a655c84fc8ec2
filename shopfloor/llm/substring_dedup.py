"""Cut passages of words that an earlier document already holds.

A passage repeats where a window of words also starts in a document with a
smaller id. The windows are the suffixes of all texts, cut at the window's
length. They are split by prefixes of variable length: a short gram inside
each window (its anchor, see ``repeats``) stands for the first split, and only
groups that hold more than one document are split further, by the whole window.
A window that ends up in one group with another document's is a node of the
suffix tree at that depth with several leaves, and so a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm import repeats
from shopfloor.llm import text_arrays as ta


def repeated_windows(texts: DataFrame, length: int, gram: int, common: np.ndarray) -> DataFrame:
    """Starts (in words from 0) of windows that a document with a smaller id holds too.

    ``texts`` has doc_id and text, and no text twice. Rows under a ``common`` anchor
    are dealt out by a salt as well, so none of them piles up in one task. Returns
    doc_id, starts (array).
    """
    id_type, salt = texts.schema["doc_id"].dataType.simpleString(), repeats.salt_common()

    # counted in windows over the dealt rows, so each row is moved once
    anchors = texts.mapInArrow(
        repeats.anchor_rows(repeats.words, length, gram, common), f"doc_id {id_type}, anchor long, places int, common boolean"
    ).select("doc_id", "anchor", salt).withColumn("docs", F.count("*").over(Window.partitionBy("anchor", "salt")))
    by_doc = anchors.where("docs > 1 or salt > 0").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))

    windows = texts.join(by_doc, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        repeats.window_rows(repeats.words, length, gram, common), f"doc_id {id_type}, window long, start int, common boolean"
    ).select("doc_id", "window", "start", salt).withColumn("owner", F.min("doc_id").over(Window.partitionBy("window", "salt")))
    later = windows.where("doc_id > owner")
    # the first document of each salt may still come after that of another
    firsts = windows.where(F.when(F.col("salt") > 0, F.col("doc_id") == F.col("owner")))
    late_firsts = firsts.withColumn("owner", F.min("doc_id").over(Window.partitionBy("window"))).where("doc_id > owner")
    return later.unionAll(late_firsts).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def _cut(length: int):
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            data, bounds = ta.text_bytes(block.column(1))
            begins, ends = ta.word_spans(data, bounds)
            first = np.searchsorted(begins, bounds)
            starts = block.column(3)
            owner = np.repeat(np.arange(block.num_rows), starts.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
            at = starts.flatten().to_numpy() + first[owner]
            cover = np.zeros(len(begins) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            removed = np.cumsum(cover[:-1]) > 0
            copy = block.column(2).to_numpy(zero_copy_only=False) & (np.diff(first) >= length)
            removed |= np.repeat(copy, np.diff(first))
            text = data.tobytes()
            kept = [b" ".join([text[begins[i] : ends[i]] for i in np.flatnonzero(~removed[lo:hi]) + lo]).decode()
                    for lo, hi in zip(first[:-1], first[1:])]
            gone = np.concatenate([[0], np.cumsum(removed)])
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(np.diff(first)), pa.array(gone[first[1:]] - gone[first[:-1]]), pa.array(kept)],
                ["doc_id", "n_words", "n_removed", "kept"])
    return run


def cut_repeated_passages(documents: DataFrame, length: int = 13, gram: int = 6) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also starts in a
    document with a smaller id. Windows are judged on the texts as given.

    ``documents`` needs doc_id (unique, not null) and text; other columns are
    ignored. Words are runs of characters other than ASCII white space; null and
    empty texts have none. Returns doc_id, n_words, n_removed, kept: the words
    left, joined by single spaces.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = repeats.with_copies(documents)
    common = repeats.common_anchors(documents, repeats.words, length, gram)
    repeated = repeated_windows(texts.where("not copy").select("doc_id", "text"), length, gram, common)
    return (
        texts.join(repeated, "doc_id", "left").select("doc_id", "text", "copy", "starts")
        .mapInArrow(_cut(length), f"doc_id {id_type}, n_words long, n_removed long, kept string")
    )
