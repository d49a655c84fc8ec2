"""Prepare a folder of documents for language-model training.

Five stages, each a function of (session, documents, folder of tables), run in
order. What a stage returns is written as Parquet under the session's checkpoint
folder and read back as the next stage's documents, so a lost executor never
costs more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import decontamination, line_dedup, near_duplicates, quality, queries
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import write_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or that the trained classifier finds bad."""
    return quality.drop_bad_documents(docs, _table(spark, sf_dir, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds too."""
    return line_dedup.drop_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontamination.drop_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their target weights."""
    return queries.mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near dedup", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table; the chosen training documents."""
    docs = _table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{work}/stage-{number}")
    return docs
