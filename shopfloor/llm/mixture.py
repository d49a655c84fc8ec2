"""Mix sources to target weights under a token budget.

Weights form a tree, such as domain, language and source. A node's budget is
split among its children by weight. A child that has too little text, even when
repeated for the allowed number of epochs, is taken whole, and its siblings
share the rest before any of the shortage goes back up to the node's own
siblings. Each leaf then contributes a prefix of its documents in an order that
a seed fixes anew for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import new_work_dir
from shopfloor.sources.tables import write_table

RANGE_BITS = 12


def split_budget(budget: float, weights: Sequence[float], room: Sequence[float]) -> list[float]:
    """Split ``budget`` by weight; what a full child cannot take goes to the others."""
    given, open_ = [0.0] * len(weights), [i for i, r in enumerate(room) if r > 0 and weights[i] > 0]
    left = min(budget, sum(room[i] for i in open_))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] >= room[i] * total]
        if not full:
            for i in open_:
                given[i] = left * weights[i] / total
            break
        for i in full:
            given[i] = room[i]
        left = max(left - sum(room[i] for i in full), 0.0)
        open_ = [i for i in open_ if i not in full]
    return given


def leaf_budgets(tokens: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float, epochs: int) -> dict[tuple, float]:
    """Token budget of every leaf. ``tokens`` has the leaves' sizes by path from the
    root, ``weights`` those of any nodes by path; a node without one weighs 1."""
    room: dict[tuple, float] = {}
    for path, n in tokens.items():
        usable = n * epochs
        for depth in range(len(path), -1, -1):
            room[path[:depth]] = room.get(path[:depth], 0) + usable
            # what nobody wants takes no part of the budget of the nodes above it
            usable *= weights.get(path[:depth], 1.0) > 0
    children: dict[tuple, list[tuple]] = {}
    for path in room:
        if path:
            children.setdefault(path[:-1], []).append(path)
    budgets, result = {(): min(budget, room.get((), 0))}, {}
    for path in sorted(room, key=len):
        below = sorted(children.get(path, []), key=repr)
        if not below:
            result[path] = budgets[path]
        shares = split_budget(budgets[path], [weights.get(c, 1.0) for c in below], [room[c] for c in below])
        budgets.update(zip(below, shares))
    return {path: b for path, b in result.items() if path in tokens}


def mix_sources(documents: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget_share: float = 0.5,
                epochs: int = 2, seed: int = 0) -> DataFrame:
    """The documents chosen, all columns, plus ``epoch`` (from 0) and ``n_tokens``.

    ``documents`` needs doc_id, text and the columns in ``levels``, from root to
    leaf; ``epoch`` and ``n_tokens`` are replaced if there. The budget is
    ``budget_share`` of all tokens (words apart by white space). Null levels are
    a child of their own. A document appears once per epoch that includes it. A
    leaf's last document is taken if it begins within the budget, so each leaf
    meets its budget to within one document; documents without tokens come along
    with their place in the order. Only the plan, one row per leaf, passes
    through the session's driver and is broadcast; texts are never shuffled.
    """
    spark = documents.sparkSession
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    counted = documents.drop("epoch").withColumn("n_tokens", words)
    sized = write_table(counted.select("doc_id", "n_tokens", *levels), f"{new_work_dir(spark, 'mixture')}/sizes")
    sizes = {tuple(r[:-1]): r[-1] for r in sized.groupBy(*levels).agg(F.sum("n_tokens")).collect()}
    budgets = leaf_budgets(sizes, weights, budget_share * sum(sizes.values()), epochs)
    # whole epochs of each leaf, and how many tokens to take from the next
    plan = {path: (int(b // sizes[path]), float(b % sizes[path])) if sizes[path] else (0, 0.0) for path, b in budgets.items()}
    names = [f"_level{i}" for i in range(len(levels))]
    types = [documents.schema[c].dataType.simpleString() for c in levels]
    path_schema = "".join(f"{n} {t}, " for n, t in zip(names, types))
    same = [F.col(c).eqNullSafe(F.col(n)) for n, c in zip(names, levels)]
    place = F.xxhash64(F.lit(seed), "_whole", "doc_id")

    # The prefix ends where the leaf's running sum meets its part: first find the range of
    # places where that happens from the sums of all ranges, then the document inside it.
    leaves = spark.createDataFrame([(*path, *p) for path, p in plan.items()], path_schema + "_whole int, _part double")
    rows = (
        sized.join(F.broadcast(leaves), same).where("_part > 0")
        .select("doc_id", "n_tokens", "_part", *names, place.alias("_place")).withColumn("_range", F.shiftright("_place", 64 - RANGE_BITS))
    )
    ranges = rows.groupBy(*names, "_part", "_range").agg(F.sum("n_tokens").alias("_in"))
    before = F.sum("_in").over(Window.partitionBy(*names).orderBy("_range")) - F.col("_in")
    ends = (
        ranges.withColumn("_before", before).where("_before < _part")
        .groupBy(*names).agg(F.max("_range").alias("_end"), F.max_by("_before", "_range").alias("_before")).collect()
    )
    ends = spark.createDataFrame([tuple(r) for r in ends], ", ".join(f"{n}_end {t}" for n, t in zip(names, types)) + ", _end long, _before long")
    ahead = F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("_place", "doc_id")) - F.col("n_tokens")
    cuts = (
        rows.join(F.broadcast(ends), [*[F.col(n).eqNullSafe(F.col(f"{n}_end")) for n in names], F.col("_range") == F.col("_end")])
        .withColumn("_ahead", F.col("_before") + ahead).where("_ahead < _part")
        .groupBy(*names).agg(F.max(F.struct("_place", "doc_id")).alias("_cut")).collect()
    )
    cut_at = {tuple(r[:-1]): tuple(r[-1]) for r in cuts}
    id_type = documents.schema["doc_id"].dataType.simpleString()
    final = spark.createDataFrame([(*path, whole, *cut_at.get(path, (None, None))) for path, (whole, _) in plan.items()],
                                  f"{path_schema}_whole int, _cut_place long, _cut_id {id_type}")
    in_part = (place < F.col("_cut_place")) | ((place == F.col("_cut_place")) & (F.col("doc_id") <= F.col("_cut_id")))
    times = F.col("_whole") + F.coalesce(in_part, F.lit(False)).cast("int")
    chosen = counted.join(F.broadcast(final), same).withColumn("_times", times).where("_times > 0")
    kept = [c for c in documents.columns if c not in ("epoch", "n_tokens")]
    return chosen.select(*kept, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"), "n_tokens")
