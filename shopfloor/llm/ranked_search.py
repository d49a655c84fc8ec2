"""Rank all documents for each of a set of items, by shared terms.

Documents are cut down to the terms that items use, most frequent first, so that
many begin alike: sorted, they form a prefix tree (an FP-tree). A node knows the
most often that any document below it holds each term, and the least length
penalty below it. A document made of those would score at least as high as any
below the node. So each item walks the tree depth first, best branch first, and
leaves out what cannot reach its ranking any more.
"""

from __future__ import annotations

import heapq
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopfloor.llm import text_arrays as ta
from shopfloor.llm.corpus_counts import restore, squeeze
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import write_table

LEAF_DOCUMENTS, DEEPEST = 32, 400
BLOCK_TERMS = 1 << 16

_IN_TERM = np.array([chr(c).isalnum() for c in range(128)] + [True] * 128)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and each row's first (plus the end). Terms are runs of ASCII
    letters and digits and any characters beyond ASCII, with A-Z in lower case."""
    data, bounds = ta.text_bytes(texts)
    data = ta.lower_ascii(data)
    starts, ends = ta.runs_of(_IN_TERM[data], bounds)
    return ta.span_hashes(ta.prefix_hashes(ta.byte_values(data)), starts, ends), np.searchsorted(starts, bounds)


def _vectors(terms: np.ndarray):
    """Arrow function: doc_id, text -> doc_id, size (all terms), and the places in ``terms``
    of those it holds, packed, with their numbers."""
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            hashes, first = term_hashes(block.column(1))
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            row = np.repeat(np.arange(block.num_rows), np.diff(first))
            known = terms[place] == hashes
            keys, times = np.unique((row[known] << 32) | place[known], return_counts=True)
            cut = np.searchsorted(keys >> 32, np.arange(block.num_rows + 1))
            spans = list(zip(cut[:-1], cut[1:]))
            keys &= (1 << 32) - 1
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(np.diff(first)), pa.array([squeeze(keys[i:j]) for i, j in spans], pa.binary()),
                 pa.array([squeeze(times[i:j]) for i, j in spans], pa.binary())], ["doc_id", "size", "terms", "times"])
    return run


def _count_holders(batches):
    """Arrow function: terms -> term, holders, added up over each batch."""
    for batch in batches:
        if batch.num_rows:
            term, holders = np.unique(np.concatenate([restore(v) for v in batch.column(0)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int64)), pa.array(holders)], ["term", "holders"])


class _Rows:
    """Term vectors to be scored together: documents, or what bounds a subtree."""

    def __init__(self, terms: list[np.ndarray], times: list[np.ndarray], penalty: np.ndarray, ids: np.ndarray, below: list | None = None):
        self.rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        self.terms, self.times = np.concatenate(terms), np.concatenate(times)
        self.penalty, self.ids, self.below = penalty, ids, below

    def scores(self, weight: np.ndarray) -> np.ndarray:
        """Each row's score for an item, given the weights of its terms and 0 for others."""
        weights = weight[self.terms]
        at = np.flatnonzero(weights)
        rows, times = self.rows[at], self.times[at]
        part = weights[at] * ((1_000_000_000 * times) // (1000 * times + 8 * self.penalty[rows]))
        sums = np.concatenate([[0], np.cumsum(part)])
        cut = np.searchsorted(rows, np.arange(len(self.penalty) + 1))
        return sums[cut[1:]] - sums[cut[:-1]]

    def summary(self) -> tuple[np.ndarray, np.ndarray, int, int]:
        """The terms of all rows with the most times any holds them, the least penalty and id."""
        order = np.lexsort((self.times, self.terms))
        terms, times = self.terms[order], self.times[order]
        last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else order
        return terms[last], times[last], self.penalty.min(), self.ids.min()


def _tree(terms: list[np.ndarray], times: list[np.ndarray], penalty: np.ndarray, ids: np.ndarray) -> _Rows:
    """The prefix tree over vectors in sorted order, all terms by falling frequency."""
    def node(lo: int, hi: int, depth: int, level: int) -> _Rows:
        if hi - lo > LEAF_DOCUMENTS and level < DEEPEST:
            # follow the path that all share to where it forks
            shared = min(len(terms[lo]), len(terms[hi - 1]))
            fork = np.flatnonzero(terms[lo][depth:shared] != terms[hi - 1][depth:shared])
            depth = depth + int(fork[0]) if len(fork) else shared
            at = np.array([t[depth] if len(t) > depth else -1 for t in terms[lo:hi]])
            cuts = [lo, *(lo + 1 + np.flatnonzero(np.diff(at))), hi]
            if len(cuts) > 2:
                below, start = [], lo
                for i, j in zip(cuts[:-1], cuts[1:]):
                    # small branches side by side are one leaf
                    if j - i > LEAF_DOCUMENTS or j - start > LEAF_DOCUMENTS:
                        if i > start:
                            below.append(node(start, i, depth, level + 1))
                        start = i
                    if j - i > LEAF_DOCUMENTS:
                        below.append(node(i, j, depth + 1, level + 1))
                        start = j
                if hi > start:
                    below.append(node(start, hi, depth, level + 1))
                parts = [b.summary() for b in below]
                return _Rows([p[0] for p in parts], [p[1] for p in parts], np.array([p[2] for p in parts]),
                             np.array([p[3] for p in parts]), below)
        return _Rows(terms[lo:hi], times[lo:hi], penalty[lo:hi], ids[lo:hi])

    return node(0, len(terms), 0, 0)


def _search(tree: _Rows, weight: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
    """Add the tree's documents to ``best``, a heap of the k highest (score, -doc_id)."""
    open_ = [(0, 0, tree)]
    while open_:
        bound, least_id, rows = open_.pop()
        if rows is not tree and len(best) == k and (bound, -least_id) < best[0]:
            continue
        scores = rows.scores(weight)
        floor = best[0][0] if len(best) == k else 1
        chosen = np.flatnonzero(scores >= max(floor, 1))
        if rows.below is not None:
            open_ += [(int(scores[i]), int(rows.ids[i]), rows.below[i]) for i in chosen[np.argsort(scores[chosen], kind="stable")]]
            continue
        for found in zip(scores[chosen].tolist(), (-rows.ids[chosen]).tolist()):
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def _rank(items: list[tuple[object, np.ndarray]], weights: np.ndarray, rank_of: np.ndarray, documents: int, all_terms: int, k: int, id_type: pa.DataType):
    """Arrow function: vectors -> item_id, doc_id, score of each item's k best documents in the task.

    A tree holds one batch of documents; what an item has found so far bounds its next search."""
    def run(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            size = batch.column(1).to_numpy()
            penalty = 10 + (90 * size * documents) // all_terms
            vectors = []
            for terms, times in zip(batch.column(2), batch.column(3)):
                rank = rank_of[restore(terms).astype(np.int64)]
                order = np.argsort(rank)
                vectors.append((rank[order], restore(times)[order].astype(np.int64)))
            order = sorted(range(len(vectors)), key=[r.astype(">u4").tobytes() for r, _ in vectors].__getitem__)
            if not order:
                continue
            tree = _tree([vectors[i][0] for i in order], [vectors[i][1] for i in order], penalty[order],
                         batch.column(0).to_numpy()[order])
            for (_, terms), found in zip(items, best):
                weight = np.zeros(len(weights), np.int64)
                weight[rank_of[terms]] = weights[terms]
                _search(tree, weight, found, k)
        rows = [(i, -d, s) for (i, _), found in zip(items, best) for s, d in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.int64())], ["item_id", "doc_id", "score"])
    return run


def _item_blocks(items: DataFrame, block_terms: int):
    """Blocks of (item_id, its distinct terms' hashes) with about ``block_terms`` terms at most."""
    block, held = [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        terms = np.unique(term_hashes(pa.array([text], pa.string()))[0])
        if len(terms):
            block.append((item_id, terms))
            held += len(terms)
        if held >= block_terms:
            yield block
            block, held = [], 0
    if block:
        yield block


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank (from 1), doc_id, score.

    A term weighs floor(1000 * ln((2N + 2) / (2 df + 1))), where ``df`` of the N documents
    with any term hold it. In a document of n terms (L in all documents) that holds it tf
    times it adds weight * (10**9 tf // (1000 tf + 8 m)), m = 10 + 90 n N // L. Each of an
    item's terms counts once; documents without a score above 0 are left out, and
    equal scores go by rising doc_id.

    ``documents`` needs doc_id (an integer, unique, not null) and text, ``items`` item_id
    (unique) and text; other columns are ignored. Null texts have no terms. The items
    are taken in blocks of about ``block_terms`` terms, one after the other. Executors
    and the session's driver hold one block at a time, and each is ranked in a pass of
    its own over all documents.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "ranked_search")
    id_type, item_type = (df.schema[c].dataType for df, c in ((documents, "doc_id"), (items, "item_id")))
    schema = f"item_id {item_type.simpleString()}, doc_id long, score long"
    ranked = []
    for number, block in enumerate(_item_blocks(items, block_terms)):
        terms = np.unique(np.concatenate([t for _, t in block]))
        vectors = write_table(
            documents.select("doc_id", "text").mapInArrow(
                _vectors(terms), f"doc_id {id_type.simpleString()}, size long, terms binary, times binary").where("size > 0"),
            f"{work}/vectors-{number}")
        count, size = vectors.agg(F.count("*"), F.sum("size")).first()
        holders = np.zeros(len(terms), np.int64)
        for term, held in vectors.select("terms").mapInArrow(_count_holders, "term long, holders long").groupBy("term").agg(F.sum("holders")).collect():
            holders[term] = held
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(h) + 1))) for h in holders])
        rank_of = np.empty(len(terms), np.int64)
        rank_of[np.argsort(-holders, kind="stable")] = np.arange(len(terms))
        placed = [(item_id, np.searchsorted(terms, own)) for item_id, own in block]
        best = vectors.mapInArrow(_rank(placed, weights, rank_of, count, size or 1, k, to_arrow_type(item_type)), schema)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked.append(write_table(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), f"{work}/ranked-{number}"))
    if not ranked:
        return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, ranked).select("item_id", "rank", "doc_id", "score")
