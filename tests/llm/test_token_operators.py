"""Packing, token alignment and ranked search against plain Python, on small invented texts."""

from __future__ import annotations

import math
import os
import random
import re
import struct
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from shopfloor.llm import packing, ranked_search, token_alignment
from shopfloor.sources.tables import write_table

FOLDER = Path(os.environ["TOKENIZER_DIR"])
SCHEMA = "doc_id long, text string, source string, length string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def invented_texts() -> list[str | None]:
    """Made-up texts, with what tokenizers treat specially."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéßÀ東") for _ in range(rng.randrange(1, 8))) for _ in range(200)]
    words += ["don't", "x1y2", "(a.b)", "3.14", " ", "  \n", "\r\n", "\n\n", " ", "\t", "é", "Σ", "İx", "|a|"]
    texts: list[str | None] = [None, "", " ", "\n", "  two  spaces  ", "a▁b", "<|endoftext|>", "it<|endoftext|>'s <s> </s>", "\0", "🙂🙂", "a" * 5000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 300))) for _ in range(40)]
    return texts + [texts[12]] * 3 + [" ".join(rng.choice(words) for _ in range(20_000))]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {5 * i + 2: t for i, t in enumerate(invented_texts())}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "hot" if i % 3 else "rare", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("weights", [None, {"rare": 3.0}])
def test_packing(documents, no_documents, texts, weights):
    definition = (FOLDER / "word_bpe_49k.json").read_bytes()
    tokenizer = Tokenizer.from_str(definition.decode())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    pieces = packing.pack_documents(documents, definition, 2, 256, 64, weights).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.doc_tokens == len(ids[p.doc_id]) and p.start == len(found[p.doc_id]) and p.length > 0
        found[p.doc_id] += struct.unpack(f"<{p.length}I", p.ids)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert found == ids
    lengths = []
    for number in range(len(sequences)):
        at = 0
        for offset, length in sorted(sequences[number]):
            assert offset == at
            at += length
        lengths.append(at)
    full = sum(map(len, ids.values())) // 256
    assert lengths[:full] == [256] * full and all(n & (n - 1) == 0 for n in lengths[full:])
    assert packing.pack_documents(no_documents, definition, 2).count() == 0


def test_packing_keeps_the_mix_in_every_window(spark):
    # Made-up sources, one with two thirds of all tokens; 'x' is one token.
    rows = [(i, "x " * (37 + i % 90), "b" if i % 3 else "a") for i in range(300)]
    definition = (FOLDER / "word_bpe_49k.json").read_bytes()
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), definition, 2, 1024, 64)
    in_window, total = defaultdict(Counter), Counter()
    for p in pieces.collect():
        in_window[p.sequence_id][rows[p.doc_id][2]] += p.length
        total[rows[p.doc_id][2]] += p.length
    share = total["a"] / sum(total.values())
    for window in range(sum(total.values()) // 1024):
        assert abs(in_window[window]["a"] - share * 1024) <= 2 * 64


def test_alignment(spark, documents, no_documents, texts, scratch):
    byte_bpe, piece_bpe = ((FOLDER / n).read_bytes() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a = Tokenizer.from_str(byte_bpe.decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=piece_bpe)
    want, count = {}, Counter()
    for i, text in texts.items():
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        if not text or b.decode(ids_b) != text or "▁" in text:
            want[i] = None
            continue
        size = {t: len(n) for n, t in a.get_vocab().items() if t in set(ids_a)}
        ends_a = np.cumsum([size[t] for t in ids_a])
        ends_b = np.cumsum([1 if b.is_byte(t) else len(b.id_to_piece(t).replace("▁", " ").encode()) for t in ids_b])
        links = [(ids_a[np.searchsorted(ends_a, e)], ids_b[np.searchsorted(ends_b, e)]) for e in sorted({*ends_a, *ends_b})]
        groups, x, y = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            until_a, until_b = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
            groups.append(",".join(map(str, ids_a[x:until_a])) + "|" + ",".join(map(str, ids_b[y:until_b])))
            x, y = until_a, until_b
        want[i] = len(ids_a), len(ids_b), len(groups), len(links), ";".join(groups), links
        count.update(links)
    best = defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    aligned = write_table(token_alignment.align_tokens(documents, byte_bpe, piece_bpe), f"{scratch}/aligned")
    rated = {r.doc_id: (r.n_best, r.count_sum) for r in token_alignment.rate_links(aligned).collect()}
    for r in aligned.collect():
        if want[r.doc_id] is None:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (0, 0, 0, 0, "") and r.doc_id not in rated
            continue
        *measures, links = want[r.doc_id]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups] == measures
        assert rated[r.doc_id] == (sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
    assert sum(w is None for w in want.values()) < 10
    nothing = write_table(token_alignment.align_tokens(no_documents, byte_bpe, piece_bpe), f"{scratch}/nothing")
    assert token_alignment.rate_links(nothing).count() == 0


def test_alignment_of_texts_that_end_in_a_space(spark):
    byte_bpe, piece_bpe = ((FOLDER / n).read_bytes() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b = Tokenizer.from_str(byte_bpe.decode()), SentencePieceProcessor(model_proto=piece_bpe)
    texts = ["end ", "one end ", "."]
    got = token_alignment.align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), byte_bpe, piece_bpe)
    assert {(r.doc_id, r.n_a, r.n_b) for r in got.collect()} == {
        (i, len(a.encode(" " + t).ids), len(b.encode(t))) for i, t in enumerate(texts)}


def test_ranked_search(spark, documents, no_documents, texts):
    def terms(text):
        return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    rng, held = random.Random(2), {i: c for i, t in texts.items() if (c := terms(t))}
    n, size = len(held), sum(sum(c.values()) for c in held.values())
    holders = Counter(t for c in held.values() for t in c)
    items = {k: " ".join(rng.sample(sorted(holders), 12)).upper() if k % 2 else texts[rng.choice(sorted(held))] for k in range(12)}
    items |= {90: None, 91: "", 92: "nowhere else"}
    want = set()
    for item, text in items.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in terms(text)}
        scores = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * sum(c.values()) * n // size))) for t, w in weight.items() if t in c), i)
                  for i, c in held.items()]
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:5], 1)}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    for block_terms in (1 << 16, 40):
        assert {tuple(r) for r in ranked_search.rank_documents(documents, table, 5, block_terms).collect()} == want
    assert ranked_search.rank_documents(no_documents, table).count() == 0
    assert ranked_search.rank_documents(documents, table.limit(0)).count() == 0


def test_search_tree_with_many_alike(spark):
    """Made-up documents that share long prefixes of frequent terms, with many exact ties."""
    rng = random.Random(9)
    texts = [" ".join(f"t{j}" for j in range(40) if rng.random() < 0.97 - j / 60) for _ in range(400)] + ["t1 t2 t3"] * 200
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "t1 t2 t3"), (2, "t39 t38 t0"), (3, " ".join(f"t{j}" for j in range(40)))], "item_id int, text string")
    assert len(texts) > 4 * ranked_search.LEAF_DOCUMENTS
    few = {tuple(r) for r in ranked_search.rank_documents(documents, items, 7).collect()}
    everything = {tuple(r) for r in ranked_search.rank_documents(documents, items, 1000).where(F.col("rank") <= 7).collect()}
    assert few == everything and len(few) == 21
