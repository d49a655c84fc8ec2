"""Cut long byte strings that stand anywhere else in the corpus, same document included.

Texts are parsed into phrases: the smallest rolling hash in reach is a trigger,
and a phrase is what all windows with one trigger cover. Highly repetitive text
has few distinct phrases, so a dictionary of phrases with their counts settles
most of it: a phrase that occurs again repeats with all its windows. Only where
different phrases share a trigger can parts of them be equal; one example of
each such phrase is compared window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm import repeats
from shopfloor.llm import text_arrays as ta


def repeated_windows(texts: DataFrame, length: int, gram: int, common: np.ndarray) -> DataFrame:
    """Byte windows that start in more than one place.

    ``texts`` has doc_id and text, and no text twice. Returns doc_id and repeats:
    an array of (start, windows), each standing for that many windows in a row.
    """
    id_type, salt = texts.schema["doc_id"].dataType.simpleString(), repeats.salt_common()
    phrases = texts.mapInArrow(
        repeats.phrase_rows(repeats.single_bytes, length, gram, common),
        f"doc_id {id_type}, anchor long, phrase long, start int, windows int, common boolean",
    ).select("doc_id", "anchor", "phrase", "start", "windows", salt)
    same_trigger, same_phrase = Window.partitionBy("anchor", "salt"), Window.partitionBy("anchor", "salt", "phrase")
    phrases = phrases.withColumns({
        "times": F.count("*").over(same_phrase), "nth": F.row_number().over(same_phrase.orderBy("doc_id", "start")),
        "mixed": F.min("phrase").over(same_trigger) < F.max("phrase").over(same_trigger)})
    example = F.expr("nth = 1 and (mixed or salt > 0)")
    by_doc = phrases.where((F.col("times") > 1) | example).groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "windows", (F.col("times") > 1).alias("many"), (F.col("salt") > 0).alias("common"),
        example.alias("example"))).alias("phrases"))
    whole = by_doc.select("doc_id", F.inline("phrases")).where("many").select("doc_id", "start", "windows")
    examples = by_doc.withColumn("phrases", F.filter("phrases", lambda p: p["example"])).where(F.size("phrases") > 0)

    same_window = Window.partitionBy("window", "salt")
    windows = texts.join(examples, "doc_id").select("doc_id", "text", "phrases").mapInArrow(
        repeats.phrase_windows(repeats.single_bytes, length),
        f"doc_id {id_type}, window long, start int, many boolean, common boolean",
    ).select("doc_id", "window", "start", "many", salt).withColumns({
        "times": F.sum(F.when(F.col("many"), 2).otherwise(1)).over(same_window),
        "nth": F.row_number().over(same_window.orderBy("doc_id", "start"))})
    again = windows.where("times > 1 and not many")
    # a window found once under its salt may stand under another
    one_per_salt = windows.where(F.when(F.col("salt") > 0, F.col("nth") == 1))
    again_elsewhere = one_per_salt.withColumn("all_times", F.sum("times").over(Window.partitionBy("window"))).where(
        "times = 1 and all_times > 1")
    parts = again.select("doc_id", "start").unionAll(again_elsewhere.select("doc_id", "start")).withColumn("windows", F.lit(1))
    return parts.unionByName(whole).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))


def _cut(length: int):
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            data, bounds = ta.text_bytes(block.column(1))
            lists, sizes = block.column(3), np.diff(bounds)
            start, windows = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            owner = np.repeat(np.arange(block.num_rows), lists.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, bounds[owner] + start, 1)
            np.add.at(cover, bounds[owner] + start + windows - 1 + length, -1)
            shared = block.column(2).to_numpy(zero_copy_only=False) & (sizes >= length)
            removed = (np.cumsum(cover[:-1]) > 0) | np.repeat(shared, sizes)
            opens = removed.copy()
            opens[1:] &= ~removed[:-1]
            edges = bounds[:-1][sizes > 0]
            opens[edges] = removed[edges]
            gone, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (removed, opens))
            kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(sizes), pa.array(gone[bounds[1:]] - gone[bounds[:-1]]),
                 pa.array(spans[bounds[1:]] - spans[bounds[:-1]]), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def cut_repeated_bytes(documents: DataFrame, length: int = 400, gram: int = 200) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere
    else, overlapping places included. Strings are judged on the texts as given.

    ``documents`` needs doc_id (unique, not null) and text; other columns are
    ignored. Texts count as UTF-8 bytes, null as empty. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept: the bytes left, which may
    begin or end inside a character.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = repeats.with_copies(documents)
    common = repeats.common_anchors(documents, repeats.single_bytes, length, gram)
    repeated = repeated_windows(texts.where("not copy").select("doc_id", "text"), length, gram, common)
    return (
        texts.join(repeated, "doc_id", "left").select("doc_id", "text", (F.col("copies") > 1).alias("shared"), "repeats")
        .mapInArrow(_cut(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
