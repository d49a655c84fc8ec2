"""Quality rules: fixed text measures first, then a trained classifier.

The classifier is a logistic regression over hashed words and hashed 4-byte
character n-grams. Spark MLlib fits it on a bounded sample of labelled
documents and a second, one-feature regression on the sample's held-out part
turns its score into a calibrated probability. Scoring runs in Arrow batches
against fixed thresholds; only the weight table (``2 * 2**HASH_BITS`` floats)
goes to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import text_arrays as ta

HASH_BITS = 15
FIT_PARTITIONS = 8
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class QualityModel:
    """Weights of hashed features and the calibration of their sum."""

    weights: np.ndarray
    slope: float
    offset: float


def _hashed_features(data: np.ndarray, bounds: np.ndarray):
    """Feature numbers of a block, as two families: (numbers, first of each row plus the end)."""
    words, first_word = ta.word_hashes(data, bounds)
    starts, first_gram = ta.window_starts(bounds, 4)
    gram = data[starts].astype(np.uint32)
    for i in (1, 2, 3):
        gram |= data[starts + i].astype(np.uint32) << np.uint32(8 * i)
    gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
    return ((words >> np.uint64(64 - HASH_BITS)).astype(np.int64), first_word), (
        gram.astype(np.int64) + (1 << HASH_BITS), first_gram)


def _sparse_rows(batches):
    """Each document's features with their share of its words or n-grams."""
    for block in ta.text_blocks(batches, "text"):
        families = _hashed_features(*ta.text_bytes(block.column(block.schema.get_field_index("text"))))
        index, value = [], []
        for row in range(block.num_rows):
            found = [np.unique(x[at[row] : at[row + 1]], return_counts=True) for x, at in families]
            index.append(np.concatenate([i for i, _ in found]).astype(np.int32))
            value.append(np.concatenate([n / max(n.sum(), 1) for _, n in found]))
        yield pa.RecordBatch.from_arrays(
            [*(block.column(block.schema.get_field_index(c)) for c in ("label", "held_out")), pa.array(index, pa.list_(pa.int32())),
             pa.array(value, pa.list_(pa.float64()))], ["label", "held_out", "index", "value"])


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> QualityModel | None:
    """Fit on at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad; rows with null are not
    used). A quarter of the sample is held out for the calibration. Returns None
    where the sample lacks one of the two classes.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "label").limit(sample_rows)
    )
    size = 2 << HASH_BITS
    to_vector = F.udf(lambda index, value: SparseVector(size, index, value), VectorUDT())
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("label", "text", (F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(4)) == 0).alias("held_out"))
        .mapInArrow(_sparse_rows, "label double, held_out boolean, index array<int>, value array<double>")
        .select("label", to_vector("index", "value").alias("features"), "held_out")
        # the sample is bounded, so a few partitions hold it however many the corpus has
        .repartition(FIT_PARTITIONS)
        .persist()
    )
    fit, held_out = rows.where("not held_out"), rows.where("held_out")
    seen = rows.groupBy("held_out").agg(F.countDistinct("label")).collect()
    if len(seen) < 2 or any(n < 2 for _, n in seen):
        rows.unpersist()
        return None
    model = LogisticRegression(maxIter=60, regParam=1e-6, standardization=False).fit(fit)
    weights = model.coefficients.toArray()
    score = F.udf(lambda v: SparseVector(1, [0], [float(v.dot(weights))]), VectorUDT())
    calibration = LogisticRegression(regParam=1e-3).fit(held_out.select("label", score("features").alias("features")))
    rows.unpersist()
    return QualityModel(weights.astype(np.float32), float(calibration.coefficients[0]), float(calibration.intercept))


def _row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def _measures(data: np.ndarray, bounds: np.ndarray, words: np.ndarray, first_word: np.ndarray) -> list[np.ndarray]:
    rows = len(bounds) - 1
    starts, ends = ta.word_spans(data, bounds)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    # lines that hold a word, by row and content; each one after the first of its kind counts
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= (line_ends > line_starts) & (data[line_ends - 1] == 10) if len(data) else 0
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_row = np.searchsorted(bounds, line_starts, "right") - 1
    lines = ta.span_hashes(ta.prefix_hashes(ta.byte_values(data)), line_starts, line_ends)
    lines = ta.mix(lines + line_row.astype(np.uint64))[worded]
    line_row = line_row[worded]
    kinds = line_row[np.unique(lines, return_index=True)[1]]

    windows, first_window = ta.window_starts(first_word, REPEAT_WINDOW)
    window_row = np.repeat(np.arange(rows), np.diff(first_window))
    hashes = ta.span_hashes(ta.prefix_hashes(words), windows, windows + REPEAT_WINDOW)
    _, kind, times = np.unique(ta.mix(hashes + window_row.astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = windows[times[kind] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_WINDOW, -1)
    return [
        np.diff(first_word), _row_sums(chars[ends] - chars[starts], first_word), _row_sums(symbol[data], bounds),
        np.bincount(line_row, minlength=rows) - np.bincount(kinds, minlength=rows),
        _row_sums(np.cumsum(cover[:-1]) > 0, first_word),
    ]


def rate_documents(documents: DataFrame, model: QualityModel | None, threshold: float = 0.5,
                   min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Measures, probability of good quality and verdict per document.

    ``documents`` needs doc_id and text; other columns are ignored. Words are runs
    of characters other than ASCII white space; a null text has none. A document
    fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` per cent of them inside 8-word windows that occur
    again in it. The rest is kept if its probability reaches ``threshold``; with
    no model all of it is. Returns doc_id, the measures, base_failed,
    quality (double), kept.
    """
    def rate(batches):
        for block in ta.text_blocks(batches, "text"):
            data, bounds = ta.text_bytes(block.column(1))
            families = _hashed_features(data, bounds)
            measures = _measures(data, bounds, *ta.word_hashes(data, bounds))
            good = np.ones(block.num_rows)
            if model is not None:
                score = sum(_row_sums(model.weights[x], at) / np.maximum(np.diff(at), 1) for x, at in families)
                good = 1 / (1 + np.exp(-np.clip(model.slope * score + model.offset, -50, 50)))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), *[pa.array(m.astype(np.int64)) for m in measures], pa.array(good)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        documents.select("doc_id", "text").mapInArrow(rate, f"doc_id {id_type}, {MEASURES}, quality double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= threshold))
    )


def drop_bad_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns, that pass the base rules and a classifier trained on ``labels``."""
    model = train_quality_model(documents, labels)
    kept = rate_documents(documents, model).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(*documents.columns)
