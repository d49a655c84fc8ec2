"""Score documents by how usual their words are, with stupid backoff.

A word after others scores count(word run) / count(run without the word) if the
run occurs often enough in the corpus, else a fixed discount times its score after
one word less; alone it scores its share of all words. All counts are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import text_arrays as ta
from shopfloor.llm.corpus_counts import with_corpus_counts

LONGEST_RUN = 3
BLOCK_BYTES = 1 << 23


def _runs(block: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Each row's first word (plus the end); starts and hashes of all word runs, by length."""
    pieces = [ta.word_hashes(*ta.text_bytes(piece.column(1))) for piece in ta.text_blocks([block], "text")]
    words = np.concatenate([hashes for hashes, _ in pieces])
    first = np.cumsum(np.concatenate([[0], *(np.diff(rows) for _, rows in pieces)]))
    sums = ta.prefix_hashes(words)
    starts = [ta.window_starts(first, n)[0] for n in range(1, LONGEST_RUN + 1)]
    return first, starts, [words, *(ta.span_hashes(sums, at, at + n) for n, at in enumerate(starts[1:], 2))]


def _count(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs and their counts, after item 0, which counts all words."""
    first, _, runs = _runs(block)
    runs = np.concatenate(runs)
    hashes, counts = np.unique(runs, return_counts=True)
    return np.append(np.uint64(0), hashes), np.append(first[-1], counts)


def _score(discount: float, min_count: int):
    def run(block: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        first, starts, runs = _runs(block)
        runs = np.concatenate(runs)
        _, kind = np.unique(runs, return_inverse=True)
        counts = np.split(totals[1:][kind], np.cumsum([len(at) for at in starts])[:-1])
        del runs, kind
        shorter = np.log(counts[0])
        scores = shorter - np.log(max(totals[0], 1))
        for n, (at, count) in enumerate(zip(starts[1:], counts[1:]), 2):
            longer, last = np.zeros(len(scores)), at + n - 1
            longer[at] = np.log(count)
            scores[last] = np.where(count >= min_count, longer[at] - shorter[at], np.log(discount) + scores[last])
            shorter = longer
        n_words = np.diff(first)
        sums = np.bincount(np.repeat(np.arange(block.num_rows), n_words), scores, block.num_rows)
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"doc_id": block.column(0), "n_words": pa.array(n_words.astype(np.int64)), "mean_log_score": mean})
    return run


def backoff_scores(documents: DataFrame, discount: float = 0.4, min_count: int = 2) -> DataFrame:
    """doc_id, n_words and mean_log_score of every document under the corpus' own counts.

    ``documents`` needs doc_id (an integer, unique, not null) and text; other
    columns are ignored. Words are runs of characters other than ASCII white space.
    Each word is scored after the two before it; a run found under ``min_count`` times
    backs off to the next shorter one. A document's first word scores its share of all words.
    Null and empty texts have no words and a null score.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return with_corpus_counts(documents.select("doc_id", "text"), _count, _score(discount, min_count),
                              f"doc_id {id_type}, n_words long, mean_log_score double", BLOCK_BYTES, compress=True)
