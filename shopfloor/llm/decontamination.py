"""Find benchmark passages inside documents, also slightly edited ones.

An occurrence of an item of m characters with at most e edits shares at least
m + 1 - q * (e + 1) of the item's q-grams, all on neighbouring diagonals
(place in the document minus place in the item). So shared q-grams are counted
in overlapping bands of diagonals; bands that reach the bound are verified by
an alignment limited to the band.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.llm import text_arrays as ta

FILTER_BITS = 22
# Shared q-grams counted at a time.
HITS = 1 << 18


def _plain(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as bytes with A-Z in lower case and each run of white space as one space."""
    data, bounds = ta.text_bytes(column)
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    keep = ~space
    keep[1:] |= ~space[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(space, np.uint8(32), ta.lower_ascii(data))[keep], kept[bounds]


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``keys`` with the sums of their counts."""
    if not len(counts):
        return keys, counts
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    new = np.flatnonzero(np.append(True, np.any(np.diff(keys) != 0, axis=0)))
    return keys[:, new], np.add.reduceat(counts[order], new)


class _Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, ids: pa.Array, texts: pa.Array, q: int, edit_rate: float):
        self.ids, self.q = ids, q
        self.data, self.bounds = _plain(texts)
        sizes = np.diff(self.bounds)
        self.edits = np.minimum((sizes * edit_rate).astype(np.int64), sizes // q - 1)
        starts, first = ta.window_starts(self.bounds, q)
        item = np.repeat(np.arange(len(sizes)), np.diff(first))
        grams = ta.span_hashes(ta.prefix_hashes(ta.byte_values(self.data)), starts, starts + q)
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.place = grams[order], item[order], (starts - self.bounds[item])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def candidates(self, data: np.ndarray, bounds: np.ndarray):
        """Row, item and first diagonal of every band that reaches the item's bound.

        Shared q-grams are taken in order of their place, about ``HITS`` at a time.
        A band's count is settled once the text has moved past it, so what is held
        does not grow with how often a text repeats itself.
        """
        starts, first = ta.window_starts(bounds, self.q)
        grams = ta.span_hashes(ta.prefix_hashes(ta.byte_values(data)), starts, starts + self.q)
        hit = np.flatnonzero(self.filter[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        lo, hi = (np.searchsorted(self.grams, grams[hit], side) for side in ("left", "right"))
        total = np.cumsum(hi - lo)
        sizes, widths = np.diff(self.bounds), self.edits + 1
        bands, shared = np.zeros((3, 0), np.int64), np.zeros(0, np.int64)
        settled = []
        begin = 0
        while begin < len(hit):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + HITS, "right")))
            new = self._bands(bounds, starts[hit[begin:end]], lo[begin:end], hi[begin:end])
            bands, shared = _sum_equal(np.hstack([bands, new]), np.append(shared, np.ones(new.shape[1], np.int64)))
            row, item, band = bands
            # the last place at which one of the band's diagonals meets the item
            last = bounds[row] + (band + 2) * widths[item] + sizes[item]
            over = last < starts[hit[end]] if end < len(hit) else np.ones(len(row), bool)
            enough = shared >= sizes[item] + 1 - self.q * widths[item]
            settled.append(bands[:, over & enough])
            bands, shared = bands[:, ~over], shared[~over]
            begin = end
        row, item, band = np.hstack([bands, *settled])
        return row, item, band * widths[item]

    def _bands(self, bounds: np.ndarray, places: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Row, item and band of every shared q-gram, given the index entries [lo, hi) of each place."""
        times = hi - lo
        at = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = np.repeat(places, times)
        row = np.searchsorted(bounds, place, "right") - 1
        item = self.item[at]
        band = (place - bounds[row] - self.place[at]) // (self.edits[item] + 1)
        # a band spans two widths, so any path within the edit budget lies in one of them
        return np.stack([np.tile(row, 2), np.tile(item, 2), np.concatenate([band, band - 1])])

    def align(self, data: np.ndarray, bounds: np.ndarray, row: np.ndarray, item: np.ndarray, diagonal: np.ndarray):
        """Fewest edits that turn each item into some stretch of the document inside its band."""
        sizes, budget = np.diff(self.bounds)[item], self.edits[item]
        wide = int(3 * (budget.max() + 1)) + 1
        lanes = np.arange(wide)
        # the path may leave the band's q-gram diagonals by the budget on the left
        begin = bounds[row] + diagonal - budget
        inside = np.zeros((len(row), wide), np.int32)
        best = np.full(len(row), 1 << 20)
        for i in range(int(sizes.max())):
            at = begin[:, None] + i + lanes
            ok = (at >= bounds[row][:, None]) & (at < bounds[row + 1][:, None])
            char = self.data[np.minimum(self.bounds[item] + i, len(self.data) - 1)]
            match = ok & (data[np.clip(at, 0, len(data) - 1)] == char[:, None])
            step = inside + ~match
            step[:, :-1] = np.minimum(step[:, :-1], inside[:, 1:] + 1)
            inside = np.minimum.accumulate(step - lanes, axis=1) + lanes
            done = sizes == i + 1
            best[done] = inside[done].min(axis=1)
        return best


def _search(items: _Items):
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            data, bounds = _plain(block.column(1))
            row, item, diagonal = items.candidates(data, bounds)
            found: dict[tuple[int, int], int] = {}
            for at in range(0, len(row), 2000):
                part = slice(at, at + 2000)
                edits = items.align(data, bounds, row[part], item[part], diagonal[part])
                for r, i, e in zip(row[part], item[part], edits):
                    if e <= items.edits[i]:
                        found[r, i] = min(e, found.get((r, i), e))
            rows, of = [np.array([k[j] for k in found], np.int64) for j in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(rows)), items.ids.take(pa.array(of)), pa.array(list(found.values()), pa.int32())],
                ["doc_id", "item_id", "edits"])
    return run


def _item_blocks(benchmark: DataFrame, q: int, edit_rate: float, block_chars: int):
    ids, texts, held = [], [], 0
    id_type = pa.int64() if benchmark.schema["item_id"].dataType.simpleString() == "bigint" else None
    for item_id, text in benchmark.select("item_id", "text").where("length(text) >= %d" % q).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        held += len(text)
        if held >= block_chars:
            yield _Items(pa.array(ids, id_type), pa.array(texts), q, edit_rate)
            ids, texts, held = [], [], 0
    if ids:
        yield _Items(pa.array(ids, id_type), pa.array(texts), q, edit_rate)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08, q: int = 10,
                            block_chars: int = 1 << 20) -> DataFrame:
    """Benchmark items that stand in documents: doc_id, item_id, edits.

    An item counts as found if some stretch of the document differs from it by at
    most ``edit_rate`` edits per character (insert, delete or replace a byte), with
    case of A-Z and amount of white space ignored. ``documents`` needs doc_id and
    text, ``benchmark`` item_id and text; other columns are ignored. Null texts
    and items under ``q`` characters are never found. The benchmark is taken in
    blocks of about ``block_chars`` characters, each searched for in one pass over
    the documents, so what executors hold of it is bounded.
    """
    id_type, item_type = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, edits int"
    texts = documents.select("doc_id", "text").where("text is not null")
    found = [texts.mapInArrow(_search(items), schema) for items in _item_blocks(benchmark, q, edit_rate, block_chars)]
    return reduce(DataFrame.unionAll, found) if found else documents.sparkSession.createDataFrame([], schema)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, without those that hold a benchmark passage."""
    return documents.join(find_benchmark_passages(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
