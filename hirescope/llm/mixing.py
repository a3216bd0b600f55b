"""Mixing sources to target weights, by token budgets down a tree of groups.

The budget is divided among a node's children by weight. A child never gets
more than its subtree can supply, with its documents used up to a number of
epochs; what it cannot use goes to its siblings, and only what a whole
subtree cannot use goes to its ancestors' siblings. Each leaf then takes its
documents in a seeded order, epoch by epoch, until its budget is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.components import checkpointed

#: Parts of a leaf's seeded order; only the part where its budget ends is sorted.
ORDER_PARTS = 256


def _shared_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """``children`` (with weight, supply and the parent's ``given``) with their own budgets.

    In order of supply per weight, children are filled up for as long as
    their even share of what is left exceeds their supply; the others share
    the rest by weight.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.greatest(F.col("given") - F.coalesce(F.sum("supply").over(before), F.lit(0.0)), F.lit(0.0))
    level = rest / F.sum("weight").over(after)
    leveled = children.withColumn("level", F.when(F.col("supply") > level * F.col("weight"), level))
    # The first child that is not filled up has the highest level of those that are not.
    level = F.max("level").over(Window.partitionBy(*parent))
    return leveled.withColumn("given", F.least("supply", F.coalesce(level * F.col("weight"), F.col("supply")))).drop("level")


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float | None, share: float, epochs: int) -> DataFrame:
    """Each leaf (the ``levels`` and its ``tokens``) with the tokens it may give.

    ``weights`` names the weights of a level's values; others weigh 1, and a weight must be positive.
    Without a ``total``, the budget is a ``share`` of all tokens.
    """
    budget = F.lit(float(total)) if total is not None else share * F.col("tokens")
    given = leaves.agg(F.sum("tokens").alias("tokens")).select(F.lit(0).alias("root"), "tokens", budget.cast("double").alias("given"))
    for depth, level in enumerate(levels):
        parent, path = ["root", *levels[:depth]], ["root", *levels[: depth + 1]]
        children = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * float(epochs)).alias("supply"))
        weight = F.lit(1.0)
        for value, number in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(number)).otherwise(weight)
        children = children.withColumns({"root": F.lit(0), "weight": weight, "name": F.col(level)})
        matched = [F.col(f"child.{name}").eqNullSafe(F.col(f"parent.{name}")) for name in parent]
        condition = matched[0]
        for one in matched[1:]:
            condition = condition & one
        children = children.alias("child").join(given.alias("parent"), condition).select("child.*", "parent.given")
        given = _shared_out(children, parent).select(*path, "tokens", "given")
    return given.drop("root")


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], total: float | None = None, share: float = 0.5, epochs: int = 4, seed: int = 0) -> DataFrame:
    """doc_id, the levels, tokens and ``copies`` of every document that the mixture takes.

    ``levels`` are the tree's levels from the top, as named expressions over
    ``docs``; null is a value like others. Tokens are the runs of text between
    whitespace. A leaf's order in its last, partial epoch depends on the seed
    and the epoch; its last document may exceed the budget. Documents without
    tokens are never taken. Repeated rows are taken alike.
    """
    names = list(levels)
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    counted = docs.select("doc_id", *(column.cast("string").alias(name) for name, column in levels.items()), tokens.alias("tokens")).where("tokens > 0").transform(checkpointed)
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = budgets(leaves, names, weights, total, share, epochs)
    plan = plan.select(*(F.col(name).alias(f"leaf_{name}") for name in names), F.floor(F.col("given") / F.col("tokens") + 1e-9).cast("int").alias("full"), (F.col("given") % F.col("tokens")).alias("rest")).transform(checkpointed)
    same = F.lit(True)
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"leaf_{name}"))
    placed = counted.join(plan, same).drop(*(f"leaf_{name}" for name in names))
    place = F.xxhash64("doc_id", F.col("full"), F.lit(seed))
    placed = placed.withColumns({"place": place, "part": F.pmod(F.shiftright(place, 20), F.lit(ORDER_PARTS))})

    parts = placed.groupBy(*names, "part").agg(F.sum("tokens").alias("tokens"))
    running = F.coalesce(F.sum("tokens").over(Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(*(F.col(name).alias(f"part_{name}") for name in names), F.col("part").alias("part_part"), running.alias("before"), F.col("tokens").alias("part_tokens")).transform(checkpointed)
    same = F.col("part") == F.col("part_part")
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"part_{name}"))
    placed = placed.join(parts, same).select("doc_id", *names, "tokens", "full", "rest", "place", "part", "before", "part_tokens")

    inside = F.col("before") + F.col("part_tokens") <= F.col("rest")
    beyond = F.col("before") >= F.col("rest")
    at_end = placed.where(~inside & ~beyond)
    order = Window.partitionBy(*names, "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    at_end = at_end.withColumn("extra", (F.col("before") + F.coalesce(F.sum("tokens").over(order), F.lit(0)) < F.col("rest")).cast("int"))
    others = placed.where(inside | beyond).withColumn("extra", inside.cast("int"))
    taken = others.unionByName(at_end).withColumn("copies", F.col("full") + F.col("extra"))
    return taken.where("copies > 0").select("doc_id", *names, "tokens", "copies")
