"""Group documents whose texts are nearly the same.

A text is a weighted set of five-word shingles, weighted by how often they
occur in it and how rare they are in the corpus (TF-IDF). Improved consistent
weighted sampling draws samples that two texts share as often as their weighted
Jaccard similarity, and plain minima of hashes as often as their plain one; bands
of either bring candidates together, and the exact similarity decides.

Equal texts are collapsed first. In a bucket of candidates every text is
compared with two leaders: the one that shares most buckets with others, which
is the likeliest original of a family of copies, and one drawn anew in each
band. Texts that are then still apart are compared with the rest of their
bucket, in large buckets block by block, so no link inside a bucket is lost.
Only what the leaders leave apart costs more than one comparison per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm import text_arrays as ta
from shopfloor.llm.components import connected_components
from shopfloor.llm.corpus_counts import restore, squeeze, with_corpus_counts
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import write_table

SHINGLE = 5
BANDS, BAND_ROWS = 16, 4
SMALL_BUCKET, BLOCK_TEXTS = 16, 512


def _shingles(block: pa.RecordBatch):
    """Distinct shingles of each row: hashes in order, row numbers and counts.

    A text of fewer than five words is one shingle, an empty one too."""
    data, bounds = ta.text_bytes(block.column(block.schema.get_field_index("text")))
    words, first = ta.word_hashes(ta.lower_ascii(data), bounds)
    sums = ta.prefix_hashes(words)
    starts, window_of = ta.window_starts(first, SHINGLE)
    short = np.flatnonzero(np.diff(first) < SHINGLE)
    hashes = np.concatenate([ta.span_hashes(sums, starts, starts + SHINGLE),
                             ta.span_hashes(sums, first[short], first[short + 1])])
    rows = np.concatenate([np.repeat(np.arange(block.num_rows), np.diff(window_of)), short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return hashes[at], rows[at], np.diff(np.append(at, len(rows)))


def _count_documents(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_shingles(block)[0], return_counts=True)


def _weights(documents: int, holders: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts in the text times inverse document frequency, of shingles that ``holders`` documents hold."""
    return (counts * (1 + np.log((1 + documents) / (1 + holders.astype(np.float64))))).astype(np.float32)


def _sign(documents: int):
    """From texts and their shingles' document counts: doc_id, content, bands, and those
    counts in the order of ``_shingles``."""
    def run(block: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        draw = np.random.default_rng(11)
        gamma = draw.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
        log_gamma = np.log(draw.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
        factors = draw.integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        hashes, rows, counts = _shingles(block)
        holders = totals[np.unique(hashes, return_inverse=True)[1]]
        log_weight = np.log(_weights(documents, holders, counts))
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        bands = np.empty((block.num_rows, 2 * BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(block.num_rows, band + 1, np.uint64)
            plain = key + np.uint64(BANDS)
            for factor in factors[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                bits = hashes * factor
                plain = ta.mix(plain + np.minimum.reduceat(bits, first))
                bits ^= bits >> np.uint64(32)
                r = gamma[(bits >> np.uint64(48)).astype(np.int32)]
                log_c = log_gamma[(bits & np.uint64(0xFFFF)).astype(np.int32)]
                beta = ((bits >> np.uint64(16)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2.0**-24)
                t = np.floor(log_weight / r + beta)
                least = np.minimum.reduceat(log_c - r * (t - beta + np.float32(1)), first)
                key = ta.mix(key + least.view(np.uint32))
            bands[:, band], bands[:, BANDS + band] = key, plain
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(0, bands.size + 1, 2 * BANDS, dtype=np.int32)), pa.array(bands.ravel().view(np.int64)))
        return pa.table({"doc_id": block.column(0), "content": block.column(1), "bands": lists,
                         "holders": pa.array([squeeze(h) for h in np.split(holders, first[1:])], pa.binary())})
    return run


def _weighted_sets(documents: int):
    """Arrow function: doc_id, text, holders -> doc_id, shingles (sorted hashes), weights."""
    def run(batches):
        for block in ta.text_blocks(batches, "text"):
            hashes, rows, counts = _shingles(block)
            weights = _weights(documents, np.concatenate([restore(v) for v in block.column(2)]), counts)
            cut = np.searchsorted(rows, np.arange(block.num_rows + 1))
            parts = list(zip(cut[:-1], cut[1:]))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array([hashes[i:j].tobytes() for i, j in parts], pa.binary()),
                 pa.array([weights[i:j].tobytes() for i, j in parts], pa.binary())], ["doc_id", "shingles", "weights"])
    return run


def _similarity(ha: np.ndarray, wa: np.ndarray, hb: np.ndarray, wb: np.ndarray) -> float:
    """The larger of weighted and plain Jaccard similarity of two shingle sets."""
    at = np.minimum(np.searchsorted(hb, ha), len(hb) - 1)
    same = hb[at] == ha
    shared, common = float(np.minimum(wa[same], wb[at[same]]).sum()), int(same.sum())
    return max(shared / (float(wa.sum()) + float(wb.sum()) - shared), common / (len(ha) + len(hb) - common))


def _compare(threshold: float):
    def run(batches):
        for batch in batches:
            a, b, ha, wa, hb, wb = (batch.column(i) for i in range(6))
            near = [_similarity(*(np.frombuffer(v.as_buffer(), kind) for v, kind in zip(
                row, (np.uint64, np.float32, np.uint64, np.float32)))) >= threshold for row in zip(ha, wa, hb, wb)]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(near, pa.bool_()))
    return run


def _cells(members: DataFrame) -> DataFrame:
    """Deal crowded buckets into cells in which all texts that are still apart meet.

    ``members`` needs bucket, text_id, leader and root. Texts outside the leader's
    group are split into blocks that meet each other and every block of that group;
    side 0 of a cell is to be compared with side 1, or with itself if there is none.
    """
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("texts"), F.max(F.expr("text_id = leader")).alias("led"))
    sizes = groups.groupBy("bucket").agg(
        F.max(F.when(F.col("led"), F.col("root"))).alias("main"),
        F.ceil(F.sum(F.when(F.col("led"), F.col("texts"))) / BLOCK_TEXTS).alias("main_blocks"),
        F.ceil(F.sum(F.when(~F.col("led"), F.col("texts"))) / BLOCK_TEXTS).alias("blocks")).where("blocks > 0")
    block = "pmod(xxhash64(text_id), if(root = main, main_blocks, blocks))"
    cells = F.expr("""if(root = main,
        transform(sequence(0, blocks - 1), i -> struct(i as x, -1 - block as y, 1 as side)),
        concat(transform(sequence(0, main_blocks - 1), i -> struct(block as x, -1 - i as y, 0 as side)),
               transform(sequence(0, blocks - 1), i -> struct(least(i, block) as x, greatest(i, block) as y, int(i < block) as side))))""")
    return members.join(sizes, "bucket").withColumn("block", F.expr(block)).select(
        "bucket", "text_id", "root", F.explode(cells).alias("cell")).select("bucket", "text_id", "root", "cell.*")


def _compare_cell(threshold: float):
    """Arrow group function: the texts of a cell -> links that join different groups."""
    def run(cell: pa.Table) -> pa.Table:
        ids, (_, group) = cell["text_id"].combine_chunks(), np.unique(cell["root"].to_numpy(), return_inverse=True)
        hashes = [np.frombuffer(v.as_buffer(), np.uint64) for v in cell["shingles"]]
        weights = np.concatenate([np.frombuffer(v.as_buffer(), np.float32) for v in cell["weights"]])
        lengths = np.array([len(h) for h in hashes])
        starts = np.cumsum(lengths) - lengths
        kinds, kind = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.add.reduceat(weights, starts, dtype=np.float64)
        right = cell["side"].to_numpy() == 1
        right = right if right.any() else ~right
        own, a, b = np.zeros(len(kinds), np.float32), [], []
        for x in np.flatnonzero(cell["side"].to_numpy() == 0):
            if not (right & (group != group[x])).any():
                continue
            span = slice(starts[x], starts[x] + lengths[x])
            own[kind[span]] = weights[span]
            met = own[kind]
            shared = np.add.reduceat(np.minimum(met, weights), starts, dtype=np.float64)
            common = np.add.reduceat(met > 0, starts, dtype=np.int64)
            own[kind[span]] = 0
            near = np.maximum(shared / (total + total[x] - shared), common / (lengths + lengths[x] - common)) >= threshold
            found = np.flatnonzero(near & right & (group != group[x]))
            joined, first = np.unique(group[found], return_index=True)
            a += [x] * len(first)
            b += found[first].tolist()
            group[np.isin(group, joined)] = group[x]
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})
    return run


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document: doc_id, class_id (the smallest doc_id in it).

    Two documents are linked if the weighted or the plain Jaccard similarity of
    their five-word shingles (A-Z in lower case) reaches ``threshold``; classes
    are the connected groups. ``documents`` needs doc_id (an integer, unique, not
    null) and text; other columns are ignored. A text of fewer than five words
    is a single shingle; null and empty texts are alike and form one class.
    """
    work = new_work_dir(documents.sparkSession, "near_duplicates")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    total = documents.count()
    content = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    signed = write_table(with_corpus_counts(
        documents.select("doc_id", content.alias("content"), "text"), _count_documents, _sign(total),
        f"doc_id {id_type}, content binary, bands array<long>, holders binary"), f"{work}/signatures")
    texts = signed.groupBy("content").agg(F.min("doc_id").alias("text_id"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = texts.select("text_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    crowded = write_table(buckets.join(shared, "bucket"), f"{work}/crowded")
    central = crowded.groupBy("text_id").agg(F.sum("size").alias("centrality"))
    leaders = crowded.join(central, "text_id").groupBy("bucket").agg(
        F.max_by("text_id", F.struct("centrality", -F.col("text_id"))).alias("leader"),
        F.min_by("text_id", F.xxhash64("bucket", "text_id")).alias("second"))
    members = write_table(crowded.join(leaders, "bucket"), f"{work}/members")
    # these ids grow with the corpus, so they are never broadcast
    ids = members.select(F.col("text_id").alias("doc_id")).distinct().hint("merge")
    holders = signed.select("doc_id", "holders").join(ids, "doc_id", "left_semi").hint("merge")
    sets = write_table(
        documents.select("doc_id", "text").join(holders, "doc_id")
        .mapInArrow(_weighted_sets(total), f"doc_id {id_type}, shingles binary, weights binary"), f"{work}/sets")

    def linked(pairs: DataFrame) -> DataFrame:
        def side(name: str) -> DataFrame:
            return sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"h{name}"), F.col("weights").alias(f"w{name}"))
        both = pairs.distinct().join(side("a"), "a").join(side("b"), "b").select("a", "b", "ha", "wa", "hb", "wb")
        return both.mapInArrow(_compare(threshold), f"a {id_type}, b {id_type}")

    def ordered(x: str, y: str) -> list[Column]:
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    led = linked(members.select("text_id", F.explode(F.array("leader", "second")).alias("other"))
                 .where("text_id <> other").select(*ordered("text_id", "other")))
    roots = connected_components(led, f"{work}/led")
    rooted = members.join(roots, F.col("text_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "text_id"))
    small = rooted.where(F.col("size") <= SMALL_BUCKET).select("bucket", "text_id", "root")
    other = small.select("bucket", F.col("text_id").alias("other"), F.col("root").alias("other_root"))
    rest = small.join(other, "bucket").where("text_id < other and root <> other_root")
    large = _cells(rooted.where(F.col("size") > SMALL_BUCKET).select("bucket", "text_id", "leader", "root"))
    met = large.join(sets.withColumnRenamed("doc_id", "text_id"), "text_id").groupBy("bucket", "x", "y").applyInArrow(
        _compare_cell(threshold), f"a {id_type}, b {id_type}")
    links = linked(rest.select(*ordered("text_id", "other"))).unionAll(met).unionAll(
        roots.select(F.col("root").alias("a"), F.col("node").alias("b")))
    final = connected_components(links, f"{work}/all")
    classes = texts.select("content", "text_id").join(final, F.col("text_id") == F.col("node"), "left").select(
        "content", F.coalesce("root", "text_id").alias("class_id"))
    return signed.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id")


def keep_one_per_class(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, all columns, with only the smallest doc_id of each class left."""
    kept = near_duplicate_classes(documents, threshold).where("doc_id = class_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
