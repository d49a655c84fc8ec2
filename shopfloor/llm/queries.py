"""Each operator applied to a folder of tables, with production settings.

Every function takes the session and the folder and returns one small row per
document (or page): counts and digests rather than texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import (
    byte_dedup,
    decontamination,
    line_dedup,
    mixture,
    near_duplicates,
    ngram_scores,
    packing,
    quality,
    ranked_search,
    secret_scan,
    substring_dedup,
    token_alignment,
    url_filter,
)
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import write_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, how many an earlier document holds too, and a digest of the rest."""
    kept = line_dedup.line_keeps(_table(spark, folder, "documents").select("doc_id", "text"))
    text = line_dedup.keep_lines(F.col("text"), F.col("keep_runs"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"), "keep_runs")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is good enough to train on."""
    documents = _table(spark, folder, "documents")
    model = quality.train_quality_model(documents, _table(spark, folder, "labels"))
    return quality.rate_documents(documents, model)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, and where they stand."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.findings_by_path(documents, secret_scan.scan_new_blobs(documents))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["rule"], f["begin"], f["end"])), ",")
    counts = [F.size(F.array_remove(F.transform("findings", lambda f: f["rule"] == r.kind), False)).cast("long")
              .alias(f"n_{r.kind}") for r in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule if any."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many stand in passages of an earlier document, and a digest of the rest."""
    cut = substring_dedup.cut_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, also slightly edited, with the edits counted."""
    return decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


WEB_SOURCE = "src0"
MIXTURE_LEVELS = ("domain", "lang", "source")
MIXTURE_WEIGHTS = {
    ("web",): 0.4, ("curated",): 0.6,
    ("web", "en"): 0.5, ("web", "de"): 0.2, ("web", "fr"): 0.2, ("web", "es"): 0.1,
    ("curated", "en"): 0.4, ("curated", "de"): 0.2, ("curated", "fr"): 0.2, ("curated", "es"): 0.2,
}


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents mixed from the web crawl and curated sources, each with its share of languages.

    The result names each document's side of that split in ``domain``; where the
    documents have such a column already, theirs stays and underscores lead the new one.
    """
    taken = {c.lower() for c in documents.columns}
    domain = MIXTURE_LEVELS[0]
    while domain in taken:
        domain = f"_{domain}"
    side = F.when(F.col("source") == WEB_SOURCE, "web").otherwise("curated")
    return mixture.mix_sources(documents.withColumn(domain, side), (domain, *MIXTURE_LEVELS[1:]), MIXTURE_WEIGHTS)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for the training mix, once per epoch they appear in."""
    return mix_documents(_table(spark, folder, "documents")).drop("text", "n_chars")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per document, how many stand in long strings found elsewhere, and a digest of the rest."""
    cut = byte_dedup.cut_repeated_bytes(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's wording is in the corpus, as a mean log score per word."""
    return ngram_scores.backoff_scores(_table(spark, folder, "documents"))


def _tokenizer_file(name: str) -> bytes:
    """A public tokenizer's file, a few megabytes at most, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer match in every document."""
    aligned = token_alignment.align_tokens(
        _table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = write_table(aligned.select("*", digest).drop("groups"), f"{new_work_dir(spark, 'token_matches')}/aligned")
    rated = kept.drop("links", "times").join(token_alignment.rate_links(kept), "doc_id", "left")
    strengths = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *strengths, "groups_sha256")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


END_OF_TEXT = 2


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 4,096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
