"""Every warehouse and cleaning job equals its reference SQL run by DuckDB."""

import pytest

from hirescope import jobs
from hirescope.operators import reference_sql

from .compare import assert_same_rows, duck_rows

NAMES = sorted(n[:-4].lower() for n in dir(reference_sql)
               if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    sql = getattr(reference_sql, name.upper() + "_SQL")
    cols, expected = duck_rows(sf001, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    sql = getattr(reference_sql, name.upper() + "_SQL")
    _, expected = duck_rows(odd, sql)
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


DUCK_TO_SPARK = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double",
                 "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}


@pytest.mark.parametrize("name", NAMES)
def test_reference_types_match(spark, sf0001, name):
    import duckdb

    from .compare import TABLES

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    rel = con.sql(getattr(reference_sql, name.upper() + "_SQL"))
    duck = [DUCK_TO_SPARK.get(str(t), str(t).lower()) for t in rel.types]
    df = getattr(jobs, name)(spark, sf0001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == duck
