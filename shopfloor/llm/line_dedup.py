"""Drop lines that an earlier document already holds, whole corpus at once.

Lines are compared by a 128-bit hash of their trimmed, lower-cased text. The
hash space is cut into equal ranges; a task holds whole ranges, sorted by hash,
document and position, and streams through them to find each line's first
document. A line that a large share of all documents repeats is dealt to many
tasks by a salt, and only each task's first occurrence goes on to a second,
equal pass. The result is no text but one run-length coded bitmap of kept
lines per document, which ``keep_lines`` applies.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _runs(dropped: Column, n_lines: Column) -> Column:
    """Runs [begin, end) of kept lines, from the sorted positions of dropped ones."""
    begins = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    ends = F.concat(dropped, F.array(n_lines))
    return F.filter(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda r: r["end"] > r["begin"])


def repeated_lines(documents: DataFrame, min_chars: int = 10, salts: int = 64) -> DataFrame:
    """Positions (from 0) of lines whose key a document with a smaller id holds too.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. A key is the line without white space at its ends and with A-Z
    in lower case; keys under ``min_chars`` characters never count as repeated.
    Null or empty texts have one empty line. Returns doc_id, position.
    """
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    lines = (
        documents.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), "doc_id", "position")
        .withColumns({"range": F.shiftright("hash", 48), "salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts))})
    )

    def with_first(rows: DataFrame, *dealt_by: str) -> DataFrame:
        keys = [*dealt_by, "hash", "check"]
        rows = rows.repartition(*dealt_by).sortWithinPartitions(*keys, "doc_id", "position")
        so_far = Window.partitionBy(*keys).orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("first_doc", F.first("doc_id").over(so_far))

    salted = with_first(lines, "range", "salt")
    firsts = with_first(salted.where("doc_id = first_doc").drop("salt", "first_doc"), "range")
    later = F.col("doc_id") > F.col("first_doc")
    return salted.where(later).select("doc_id", "position").unionAll(firsts.where(later).select("doc_id", "position"))


def line_keeps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents, all columns, with what stays of each one's lines.

    Adds n_lines, n_dropped (long) and keep_runs: the bitmap of kept lines as
    runs [begin, end) of positions. Columns of these names are replaced.
    """
    dropped = (
        repeated_lines(documents, min_chars).groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.sort_array(F.collect_list("position")).alias("_dropped"))
    )
    none = F.array().cast("array<int>")
    return (
        documents.join(dropped, F.col("doc_id") == F.col("_doc"), "left")
        .withColumn("_dropped", F.coalesce("_dropped", none))
        .withColumn("n_lines", F.size(_lines(F.col("text"))))
        .withColumn("keep_runs", _runs(F.col("_dropped"), F.col("n_lines")))
        .withColumn("n_lines", F.col("n_lines").cast("long"))
        .withColumn("n_dropped", F.size("_dropped").cast("long"))
        .drop("_doc", "_dropped")
    )


def keep_lines(text: Column, keep_runs: Column) -> Column:
    """The text with only the lines in ``keep_runs``; empty if none stays."""
    def kept(lines: Column) -> Column:
        return F.flatten(F.transform(keep_runs, lambda r: F.slice(lines, r["begin"] + 1, r["end"] - r["begin"])))

    # as a lambda's argument the text is split once, and not again for every run
    return F.transform(F.array(_lines(text)), lambda lines: F.array_join(kept(lines), "\n"))[0]


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents with repeated lines cut from ``text``; same rows and columns.

    ``n_chars``, if there, is counted anew.
    """
    kept = line_keeps(documents.select("doc_id", "text", *[c for c in documents.columns if c not in ("doc_id", "text")]),
                      min_chars).withColumn("text", keep_lines(F.col("text"), F.col("keep_runs")))
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return kept.select(*documents.columns)
