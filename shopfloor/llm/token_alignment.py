"""Align the tokens of two tokenizers on the same texts.

Where tokens of both end at the same byte, the text can be cut for both at once.
Each text is divided and conquered at such shared cuts: bisection in both lists
of token ends finds one near the middle, and both halves are then taken in the
same way, all stretches of a block at a time. A stretch without a cut inside is a
group of tokens that only match as a whole. Inside groups, tokens that share bytes
are linked, and links are counted over the corpus to tell usual partners from rare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import text_arrays as ta
from shopfloor.llm.corpus_counts import restore, squeeze
from shopfloor.llm.token_ids import PieceTokenizer, word_tokenizer

BLOCK_LINKS = 1 << 22
ID_BITS = 20


def _next_shared(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each place in ``a`` the nearest from there on whose end is also in ``b``. One must exist.

    Bisection leaps from an end in one list to the next in the other until they agree."""
    at, open_ = at.copy(), np.arange(len(at))
    while len(open_):
        x = a[at[open_]]
        y = b[np.searchsorted(b, x)]
        apart = y != x
        open_ = open_[apart]
        at[open_] = np.searchsorted(a, y[apart])
    return at


def shared_cuts(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All ends that two rising lists of token ends share, text by text.

    ``bounds`` are the texts' own ends, shared by both, with 0 first."""
    back_a, back_b, last = -np.append(0, a)[::-1], -np.append(0, b)[::-1], len(a) - 1
    # a stretch goes from after one place in a to another; the ends at both are shared
    right = np.searchsorted(a, bounds[1:][np.diff(bounds) > 0])
    left, cuts = np.append(-1, right)[:-1], [right]
    while len(left):
        wide = right - left > 1
        left, right = left[wide], right[wide]
        middle = (left + right) // 2
        cut = _next_shared(a, b, middle)
        none = cut >= right
        cut[none] = last - _next_shared(back_a, back_b, last - middle[none])
        inside = cut > left
        left, cut, right, none = left[inside], cut[inside], right[inside], none[inside]
        cuts.append(cut)
        # nothing is left to find right of a cut that was only found on the way back
        left, right = np.concatenate([left, cut[~none]]), np.concatenate([cut, right[~none]])
    return np.sort(a[np.concatenate(cuts)])


def _piece_tokenizer(model: bytes) -> tuple[PieceTokenizer, np.ndarray]:
    """A sentence-piece tokenizer for texts with a space in front, and its tokens' lengths in bytes.

    Pieces whose tokens spell anything else get no ids, so their texts come out short."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(tokenizer.id_to_piece, range(tokenizer.vocab_size())))]
    space = [tokenizer.piece_to_id("▁")]

    def encode(pieces: list[str]) -> list[list[int]]:
        # the tokenizer puts a space in front of its own accord, except before nothing
        found = [ids or space for ids in tokenizer.encode([p[1:] for p in pieces], num_threads=1)]
        return [ids if b"".join([spelled[i] for i in ids]) == p.encode() else [] for p, ids in zip(pieces, found)]

    return PieceTokenizer(encode, at_letters=False), np.array([len(s) for s in spelled])


def _byte_tokenizer(definition: bytes) -> tuple[PieceTokenizer, np.ndarray]:
    """A byte-level BPE tokenizer and its tokens' lengths in bytes, one character for each."""
    from tokenizers import Tokenizer

    names = Tokenizer.from_str(definition.decode()).get_vocab()
    sizes = np.zeros(max(names.values()) + 1, np.int64)
    sizes[list(names.values())] = [len(n) for n in names]
    return word_tokenizer(definition, specials_as_text=True, keep_space=True), sizes


def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``n`` as rows of digits with room for one more character, and their lengths."""
    text = [str(i) for i in range(n)]
    width = len(text[-1]) + 1
    return np.array([t.ljust(width) for t in text], f"S{width}").view(np.uint8).reshape(n, width), np.array([len(t) for t in text])


def _write_groups(ids: list[np.ndarray], ends: list[np.ndarray], cuts: np.ndarray, bounds: np.ndarray, digits) -> pa.Array:
    """Each text's groups as a string: ``a1,a2|b1;a3|b2,b3``."""
    (a, b), (ends_a, ends_b) = ids, ends
    upto_a, upto_b = (np.searchsorted(e, cuts, "right") for e in ends)
    group_a, group_b = (np.searchsorted(cuts, e) for e in ends)
    places = [np.arange(len(a)) + np.append(0, upto_b)[group_a], np.arange(len(b)) + upto_a[group_b]]
    order, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    order[places[0]], order[places[1]] = a, b
    mark[places[0][upto_a - 1]], mark[places[1][upto_b - 1]] = ord("|"), ord(";")
    shapes, lengths = digits
    text, lengths = shapes[order], lengths[order]
    text[np.arange(len(order)), lengths] = mark
    ahead = np.concatenate([[0], np.cumsum(lengths + 1)])
    cut = ahead[np.searchsorted(ends_a, bounds, "right") + np.searchsorted(ends_b, bounds, "right")]
    flat = text[np.arange(text.shape[1]) <= lengths[:, None]].tobytes()
    return pa.array([flat[i : max(j - 1, i)] for i, j in zip(cut[:-1], cut[1:])], pa.binary()).cast(pa.string())


def align_tokens(documents: DataFrame, byte_bpe: bytes, piece_bpe: bytes) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``byte_bpe`` is the JSON definition of a byte-level BPE tokenizer (A), ``piece_bpe``
    a sentence-piece model (B) that puts a space before texts; A gets one there too.
    ``documents`` needs doc_id and text; other columns are ignored. Texts that are
    null or empty, or that the tokens of A or B do not spell exactly, have no tokens.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, groups (``a1,a2|b1;a3|b2,b3``:
    ids of A and B in order), and the distinct links with their numbers, packed for
    ``rate_links``.
    """
    def run(batches):
        (split_a, size_a), (split_b, size_b) = _byte_tokenizer(byte_bpe), _piece_tokenizer(piece_bpe)
        digits = _decimals(max(len(size_a), len(size_b)))
        for block in ta.text_blocks(batches, "text"):
            data, bounds = ta.text_bytes(pc.binary_join_element_wise("", block.column(1).fill_null(""), " "))
            (a, n_a), (b, n_b) = split_a(data, bounds), split_b(data, bounds)
            rows = np.arange(block.num_rows)
            length = np.diff(bounds)
            good = length > 1
            for ids, n, size in ((a, n_a, size_a), (b, n_b, size_b)):
                good &= np.bincount(np.repeat(rows, n), size[ids], len(rows)) == length
            a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
            ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
            bounds = np.concatenate([[0], np.cumsum(length * good)])
            cuts = shared_cuts(ends_a, ends_b, bounds)

            # a link for every stretch of bytes that no token end divides
            ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
            ends = ends[np.diff(ends, prepend=-1) > 0]
            link = (a[np.searchsorted(ends_a, ends)] << ID_BITS) | b[np.searchsorted(ends_b, ends)]
            row = np.searchsorted(bounds[1:], ends)
            keys, times = np.unique((row << (2 * ID_BITS)) | link, return_counts=True)
            at = np.searchsorted(keys >> (2 * ID_BITS), np.append(rows, len(rows)))
            links = np.diff(keys & ((1 << 2 * ID_BITS) - 1), prepend=0)
            links[at[:-1][at[:-1] < len(keys)]] = keys[at[:-1][at[:-1] < len(keys)]] & ((1 << 2 * ID_BITS) - 1)
            spans = list(zip(at[:-1], at[1:]))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(n_a * good), pa.array(n_b * good), pa.array(np.diff(np.searchsorted(cuts, bounds, "right"))),
                 pa.array(np.bincount(row, minlength=len(rows))), _write_groups([a, b], [ends_a, ends_b], cuts, bounds, digits),
                 pa.array([squeeze(links[i:j]) for i, j in spans], pa.binary()),
                 pa.array([squeeze(times[i:j]) for i, j in spans], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary")


def _links(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(restore(v), dtype=np.uint64).astype(np.int64) for v in column]


def _distinct_links(block: pa.Table) -> pa.Table:
    link, kind = np.unique(np.concatenate(_links(block["links"])), return_inverse=True)
    times = np.bincount(kind, np.concatenate([restore(v) for v in block["times"]]), len(link))
    return pa.table({"block": pa.array(np.full(len(link), block["block"][0].as_py())), "link": pa.array(link),
                     "times": pa.array(times.astype(np.int64))})


def _rate(block: pa.Table, counts: pa.Table) -> pa.Table:
    counts = counts.sort_by("link")
    known, count, best = (counts[c].to_numpy() for c in ("link", "count", "best"))
    links = _links(block["links"])
    of = np.repeat(np.arange(len(links)), [len(x) for x in links])
    at = np.searchsorted(known, np.concatenate(links))
    times = np.concatenate([restore(v) for v in block["times"]]).astype(np.int64)
    upto = [np.concatenate([[0], np.cumsum(x)]) for x in (times * best[at], times * count[at])] if len(at) else [np.zeros(1, np.int64)] * 2
    cut = np.searchsorted(of, np.arange(len(links) + 1))
    return pa.table({"doc_id": block["doc_id"], "n_best": pa.array(np.diff(upto[0][cut])), "count_sum": pa.array(np.diff(upto[1][cut]))})


def rate_links(aligned: DataFrame) -> DataFrame:
    """How usual each document's links are: doc_id, n_best, count_sum.

    ``aligned`` is a written result of ``align_tokens``. A link's count is how often its
    two ids are linked in all documents; ``count_sum`` adds up the counts of a
    document's links, ``n_best`` tells how many have the highest count of their B id.
    Blocks of documents name their distinct links once each, so usual links burden no
    partition, and each block gets back only the counts that it needs. The highest
    counts, one for each id of B, are bounded by its vocabulary and broadcast.
    """
    blocks = (aligned.agg(F.sum("n_links")).first()[0] or 0) // BLOCK_LINKS + 1
    dealt = aligned.where("n_links > 0").select("doc_id", "links", "times", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    distinct = dealt.groupBy("block").applyInArrow(_distinct_links, "block long, link long, times long")
    totals = distinct.groupBy("link").agg(F.sum("times").alias("count")).withColumn("_b", F.col("link").bitwiseAND((1 << ID_BITS) - 1))
    highest = totals.groupBy("_b").agg(F.max("count").alias("_highest"))
    counts = (
        distinct.select("block", "link").join(totals, "link").join(F.broadcast(highest), "_b")
        .select("block", "link", "count", (F.col("count") == F.col("_highest")).cast("long").alias("best"))
    )
    id_type = aligned.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_rate, f"doc_id {id_type}, n_best long, count_sum long")
