"""Find secrets in every version of every file, scanning no content twice.

Versions are content-addressed: equal texts are one blob, whatever their paths.
A ledger records which rule versions each blob has been scanned with, so a
later run scans only blobs and rules it has not seen together. Findings are
kept per blob and joined back to all of its paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches placed at a time.
RUN = 256
LEDGER = "blob binary, rule string, rule_version int, spans array<struct<begin:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are taken leftmost and non-overlapping; those whose ``group`` has
    under ``min_chars`` characters are dropped afterwards. A new ``version``
    has the rule run again over everything.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


def _spans(text: Column, rule: Rule) -> Column:
    """Spans [begin, end) in code points of the rule's matches.

    The text before, between and after the matches gives their places: each
    match begins after all earlier pieces and matches.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    before = F.split(text, rule.pattern, -1)
    parts = F.transform(F.arrays_zip(before.alias("gap"), matches.alias("match"), secrets.alias("secret")), lambda x: F.struct(
        F.char_length(x["gap"]).alias("gap"), F.char_length(x["match"]).alias("size"), F.char_length(x["secret"]).alias("secret")))
    none = F.array().cast("array<struct<begin:int,end:int>>")

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.struct(begin.alias("begin"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["secret"] >= rule.min_chars, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    def place(done: Column, run: Column) -> Column:
        at = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0))
        return F.array_append(done, F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), step))

    # appending copies the array so far, so spans are gathered in short runs and joined at the end
    runs = F.transform(F.array(parts), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(RUN)), lambda first: F.slice(p, first, RUN)))[0]
    nothing = F.array().cast("array<struct<at:int,spans:array<struct<begin:int,end:int>>>>")
    found = F.aggregate(runs, nothing, place, lambda done: F.flatten(F.transform(done, lambda run: run["spans"])))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast("array<struct<begin:int,end:int>>"))


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the blobs and rule versions that ``ledger`` lacks.

    ``versions`` needs ``text`` (null counts as empty); other columns are
    ignored. Returns blob (SHA-256), rule, rule_version and the spans found,
    empty ones included: append them to the ledger.
    """
    blobs = (
        versions.select(F.coalesce("text", F.lit("")).alias("text"))
        .groupBy(F.unhex(F.sha2("text", 256)).alias("blob")).agg(F.first("text").alias("text"))
    )
    every = F.array(*[F.lit(f"{r.kind}@{r.version}") for r in rules])
    if ledger is None:
        due = blobs.withColumn("due", every)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "rule_version")).alias("seen"))
        due = blobs.join(seen, "blob", "left").withColumn(
            "due", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))).where(F.size("due") > 0)
    results = F.array(*[F.when(F.array_contains("due", f"{r.kind}@{r.version}"), F.struct(
        F.lit(r.kind).alias("rule"), F.lit(r.version).alias("rule_version"), _spans(F.col("text"), r).alias("spans")))
        for r in rules])
    return due.select("blob", F.inline(F.filter(results, lambda x: x.isNotNull())))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per version, all its columns but text, with ``findings``: the spans
    of the current rules in its blob, ordered by begin and then by rule."""
    current = F.array(*[F.lit(f"{r.kind}@{r.version}") for r in rules])
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule"))
    found = (
        ledger.where(F.array_contains(current, F.concat_ws("@", "rule", "rule_version")) & (F.size("spans") > 0))
        .groupBy("blob").agg(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
            s["begin"].alias("begin"), order.alias("rank"), F.col("rule").alias("rule"), s["end"].alias("end")))))
            .alias("findings"))
        .select(F.col("blob").alias("_blob"), F.array_sort("findings").alias("findings"))
    )
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return (
        versions.withColumn("_of", blob).drop("text", "findings").join(found, F.col("_of") == F.col("_blob"), "left")
        .withColumn("findings", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)))
        .drop("_of", "_blob")
    )
