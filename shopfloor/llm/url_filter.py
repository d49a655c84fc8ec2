"""Allow or block pages by URL: written rules first, boosted trees for the rest.

The rules label the URLs they cover. Those labels train gradient-boosted trees
(Spark MLlib) on what a URL looks like: length, depth, share of digits,
entropy, number of parameters and what is known of its host's suffix. The trees
judge every URL that no rule covers.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import new_work_dir
from shopfloor.sources.tables import write_table

ALLOW, BLOCK = "allow", "block"
SALTS = 64
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "n_params", "suffix_share", "suffix_blocked"]


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)


def apply_rules(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """The pages with host, path, rule and rule_verdict; existing columns of these names are replaced.

    The host follows the first ``://``, in lower case (A-Z), and the path follows
    it up to ``?`` or ``#``. Both are empty where the URL is null or has no
    ``://``. Of all rules that fit, the longest decides; rule is null if none
    does. ``rules`` is a short written policy that becomes one expression.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return (
        pages.withColumn("host", F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase))
        .withColumn("path", F.regexp_extract(url, parts, 2))
        .withColumn("rule", rule).withColumn("rule_verdict", verdict)
    )


def _entropy(text: Column) -> Column:
    """Bits per character."""
    chars = F.split(text, "")
    size = F.char_length(text)
    weight = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.log2(
        (size - F.char_length(F.replace(text, c)) + 0.0)) * (size - F.char_length(F.replace(text, c))))
    return F.when(size > 0, F.log2(size + 0.0) - weight / size).otherwise(0.0)


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def suffix_statistics(ruled: DataFrame) -> DataFrame:
    """For every host suffix its share of pages and, of its ruled pages, the share blocked.

    The blocked share is drawn towards one half where few pages are ruled. The
    counts are written once, so later steps do not read the pages for them again.
    """
    spark = ruled.sparkSession
    blocked = F.count_if(F.col("rule_verdict") == BLOCK)
    counts = write_table(ruled.groupBy(_suffix(F.col("host")).alias("_suffix")).agg(
        F.count("*").alias("pages"), ((blocked + 5) / (F.count("rule_verdict") + 10)).alias("suffix_blocked")),
        f"{new_work_dir(spark, 'url_filter')}/suffixes")
    pages = counts.agg(F.sum("pages")).first()[0] or 1
    return counts.select("_suffix", (F.col("pages") / F.lit(pages)).alias("suffix_share"), "suffix_blocked")


def _with_suffixes(ruled: DataFrame, suffixes: DataFrame, most_sent: int) -> DataFrame:
    """The pages with the statistics of their suffix.

    Up to ``most_sent`` suffixes are sent to every executor. More are joined by a
    shuffle in which each suffix's pages are dealt over ``SALTS`` tasks, as one
    suffix may hold most pages.
    """
    same = _suffix(F.col("host")) == F.col("_suffix")
    if suffixes.count() <= most_sent:
        return ruled.join(F.broadcast(suffixes), same, "left").drop("_suffix")
    copies = suffixes.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")
    return ruled.join(copies, same & (salt == F.col("_salt")), "left").drop("_suffix", "_salt")


def lexical_features(ruled: DataFrame, suffixes: DataFrame, most_sent: int = 100_000) -> DataFrame:
    """The pages with the columns in ``FEATURES``, all double and never null."""
    url = F.coalesce("url", F.lit(""))
    features = {
        "length": F.char_length(url),
        "host_length": F.char_length("host"),
        "depth": F.char_length("path") - F.char_length(F.replace("path", F.lit("/"))),
        "digit_ratio": (F.char_length(url) - F.char_length(F.translate(url, string.digits, ""))) / F.greatest(F.char_length(url), F.lit(1)),
        "entropy": _entropy(url),
        "n_params": F.regexp_count(url, F.lit("[?&]")),
        "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
        "suffix_blocked": F.coalesce("suffix_blocked", F.lit(0.5)),
    }
    joined = _with_suffixes(ruled.drop("suffix_share", "suffix_blocked"), suffixes, most_sent)
    return joined.withColumns({k: v.cast("double") for k, v in features.items()})


def train_url_model(featured: DataFrame, sample_rows: int = 20_000) -> PipelineModel | None:
    """Boosted trees fitted on at most ``sample_rows`` ruled pages, drawn by a hash of their URL.

    Both verdicts weigh the same in total. Returns None where the sample lacks one.
    """
    sample = (
        featured.where("rule_verdict is not null").orderBy(F.xxhash64("url"), "url").limit(sample_rows)
        .select((F.col("rule_verdict") == BLOCK).cast("double").alias("label"), *FEATURES).persist()
    )
    rows, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=7, predictionCol="blocked", weightCol="weight")
    steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees])
    weight = F.when(F.col("label") == 1, 0.5 / max(blocked, 1)).otherwise(0.5 / max(rows - blocked, 1)) * rows
    model = steps.fit(sample.withColumn("weight", weight)) if 0 < blocked < rows else None
    sample.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, sample_rows: int = 20_000) -> DataFrame:
    """page_id, host, path, rule and verdict for every page.

    ``pages`` needs page_id and url; other columns are ignored. Where no rule
    covers a URL the trees decide; without trees (the rules label no page, or
    all alike) it is allowed.
    """
    ruled = apply_rules(pages.select("page_id", "url"), rules)
    featured = lexical_features(ruled, suffix_statistics(ruled))
    model = train_url_model(featured, sample_rows)
    judged = model.transform(featured) if model else featured.withColumn("blocked", F.lit(0.0))
    learnt = F.when(F.col("blocked") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learnt).alias("verdict"))
