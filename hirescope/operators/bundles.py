"""Skills that employers ask for together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import split_skill_list

LEAST_PERCENT = 1


def skill_bundles(jobs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Pairs and triples of skills that at least ``least_percent`` of postings with skills name.

    A bundle's skills are each as frequent as the bundle, so rarer skills are
    dropped before bundles are formed. The skills that stay are few: at 1
    percent, at most a hundred times the mean number of skills in a posting.
    """
    skills = jobs.select(F.array_sort(split_skill_list(F.col("skills_raw"))).alias("skills")).where(F.size("skills") > 0)
    total = skills.count()
    counted = skills.select(F.explode("skills").alias("skill")).groupBy("skill").count()
    frequent = counted.where(F.col("count") * 100 >= total * least_percent).collect()
    names = F.lit([row["skill"] for row in frequent]).cast("array<string>")
    share = F.map_from_arrays(names, F.lit([row["count"] / total for row in frequent]).cast("array<double>"))

    listed = skills.select(F.array_intersect("skills", names).alias("skills"))
    later = lambda skill: F.filter("skills", lambda other: other > skill)
    pairs = F.flatten(F.transform("skills", lambda a: F.transform(later(a), lambda b: F.array(a, b))))
    triples = F.flatten(F.transform("pairs", lambda pair: F.transform(later(pair[1]), lambda c: F.array(pair[0], pair[1], c))))
    bundles = listed.withColumn("pairs", pairs).select(F.explode(F.concat("pairs", triples)).alias("bundle"))
    bundles = bundles.groupBy("bundle").agg(F.count(F.lit(1)).alias("postings")).where(F.col("postings") * 100 >= total * least_percent)
    by_chance = F.aggregate("bundle", F.lit(1.0), lambda product, skill: product * share[skill])
    support = F.col("postings") / F.lit(float(total))
    return bundles.select(F.array_join("bundle", ", ").alias("skills"), F.size("bundle").alias("size"), "postings",
                          support.alias("support"), (support / by_chance).alias("lift"))
