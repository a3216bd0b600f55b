"""Declarative data-quality checks over the warehouse.

Each check returns failing rows or a failure count; the report evaluates all
declared checks. All not-null checks share one aggregation over the union of
their relations, all unique checks another, and relationship checks are anti
joins counted together, so the report is a handful of shuffles and no check
pulls a relation to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_FOREIGN_KEYS = ("company_key", "location_key", "date_key", "salary_key")


def check_not_null(df: DataFrame, columns=FACT_FOREIGN_KEYS, key: str = "job_key") -> DataFrame:
    """One row (key, column_name) per row and checked column holding null; '' passes."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(key), F.explode(F.filter(flagged, lambda x: x.isNotNull()))
                      .alias("column_name")))




def checked_values(relations: dict[str, DataFrame], checks) -> DataFrame:
    """(relation, column_name, value) for every non-null value of every checked column.

    Values are compared as text; every checked key is a string or an integer,
    whose text form is one-to-one.
    """
    parts = [relations[rel].filter(F.col(col).isNotNull())
             .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"),
                     F.col(col).cast("string").alias("value"))
             for rel, col in checks]
    return reduce(DataFrame.unionByName, parts)


def check_unique(relations: dict[str, DataFrame], checks) -> DataFrame:
    """Repeated values for each (relation, column) pair in ``checks``.

    All checked columns go through one aggregation, partial on the map side,
    so the whole check is a single shuffle however many pairs are declared.
    """
    return (checked_values(relations, checks)
            .groupBy("relation", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
            key: str = "job_key") -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key.

    The missing keys are found among the distinct child keys (collapsed
    map-side, so a key held by a third of all rows is one row), and child
    rows are then kept by a semi join against that set of missing keys,
    which is small enough for adaptive execution to broadcast.
    """
    keys = child.filter(F.col(child_key).isNotNull()).select(child_key).distinct()
    parents = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull())
    missing = keys.join(parents, keys[child_key] == parents["_pk"], "left_anti")
    rows = child.join(missing, on=child_key, how="left_semi")
    return rows.select(F.col(key), F.lit(child_key).alias("column_name"),
                       F.col(child_key).cast("string").alias("key_value"))


def orphan_key_counts(child: DataFrame, parent: DataFrame, child_key: str,
                      parent_key: str) -> DataFrame:
    """(column_name, n) per distinct non-null child key missing from the parent.

    Child rows are counted per key first (partially, map-side), so a key held
    by a third of all rows is one row by the time it reaches the join.
    """
    counts = (child.filter(F.col(child_key).isNotNull()).groupBy(child_key)
              .agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull())
    missing = counts.join(parents, counts[child_key] == parents["_pk"], "left_anti")
    return missing.select(F.lit(child_key).alias("column_name"), "n")


def check_relationships(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orphan fact keys for each of the four dimension relationships.

    ``dims`` maps a fact foreign-key column to its dimension table, whose key
    column has the same name.
    """
    parts = [orphans(fact, dim, col, col) for col, dim in dims.items()]
    return reduce(DataFrame.unionByName, parts)


def null_flags(relation: str, df: DataFrame, columns) -> DataFrame:
    """(relation, column_name, is_null) per row and checked column."""
    flags = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).isNull().cast("int").alias("is_null"))
                                for c in columns]))
    return df.select(F.lit(relation).alias("relation"), flags.alias("s")).select(
        "relation", "s.column_name", "s.is_null")


# The seeded calendar is checked as a source table and again as the date
# dimension projected from it; the source check carries the source prefix.
SEEDED_CALENDAR = "raw_data.dim_date"

# The declared checks: relation -> columns for not_null, and unique and
# relationship pairs, in declaration order.
NOT_NULL_CHECKS = (
    ("staging_jobs", ("job_hash",)),
    (SEEDED_CALENDAR, ("date_key",)),
    ("stg_jobs", ("job_hash", "posted_date")),
    ("stg_companies", ("company_name",)),
    ("stg_locations", ("city",)),
    ("stg_skills", ("skill_name",)),
    ("int_deduplicate_jobs", ("job_hash",)),
    ("int_skills_exploded", ("job_hash", "skill_name")),
    ("dim_company", ("company_key",)),
    ("dim_location", ("location_key",)),
    ("dim_skill", ("skill_key",)),
    ("dim_date", ("date_key",)),
    ("dim_salary", ("salary_key",)),
    ("fact_jobs", ("job_key",) + FACT_FOREIGN_KEYS),
    ("mart_experience_trends", ("experience_bracket", "posting_count")),
)
UNIQUE_CHECKS = (
    (SEEDED_CALENDAR, "date_key"),
    ("stg_companies", "company_name"),
    ("stg_skills", "skill_name"),
    ("int_deduplicate_jobs", "job_hash"),
    ("dim_company", "company_key"),
    ("dim_location", "location_key"),
    ("dim_skill", "skill_key"),
    ("dim_date", "date_key"),
    ("dim_salary", "salary_key"),
    ("fact_jobs", "job_key"),
)
RELATIONSHIP_CHECKS = (
    ("company_key", "dim_company"),
    ("location_key", "dim_location"),
    ("date_key", "dim_date"),
    ("salary_key", "dim_salary"),
)


def declared_checks(spark) -> DataFrame:
    """The declared checks as rows (relation, column_name, check_name)."""
    rows = [(rel, col, "not_null") for rel, cols in NOT_NULL_CHECKS for col in cols]
    rows += [(rel, col, "unique") for rel, col in UNIQUE_CHECKS]
    rows += [("fact_jobs", col, "relationships") for col, _ in RELATIONSHIP_CHECKS]
    return spark.createDataFrame(rows, "relation string, column_name string, check_name string")


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Failures of every declared check: not_null, unique and relationships.

    ``relations`` maps relation names (staging_jobs, the staging and
    intermediate models, dimensions, fact and marts) to DataFrames. Each kind
    of check is one aggregation over the union of all its relations, so the
    report costs a handful of shuffles whatever the number of checks; every
    declared check gets a row, passing ones with 0.
    """
    nulls = reduce(DataFrame.unionByName,
                   [null_flags(rel, relations[rel], cols) for rel, cols in NOT_NULL_CHECKS])
    not_null = nulls.groupBy("relation", "column_name").agg(
        F.sum("is_null").cast("bigint").alias("failures")).withColumn("check_name", F.lit("not_null"))
    unique = check_unique(relations, UNIQUE_CHECKS).groupBy("relation", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures")).withColumn("check_name", F.lit("unique"))
    fact = relations["fact_jobs"]
    missing = reduce(DataFrame.unionByName,
                     [orphan_key_counts(fact, relations[dim], col, col)
                      for col, dim in RELATIONSHIP_CHECKS])
    related = missing.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("failures")).select(
        F.lit("fact_jobs").alias("relation"), "column_name", F.lit("relationships").alias("check_name"),
        "failures")
    found = not_null.unionByName(unique).unionByName(related)
    keys = ["relation", "column_name", "check_name"]
    # Both sides hold at most one row per declared check.
    report = declared_checks(fact.sparkSession).join(found, on=keys, how="left")
    return report.select(*keys, F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
