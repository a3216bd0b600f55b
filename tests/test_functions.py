"""Edge-case vectors of the column functions."""

import pytest
from pyspark.sql import functions as F

from hirescope.functions.city import normalize_city
from hirescope.functions.experience import HYPHEN_OR_EN_DASH, experience_bracket, parse_experience
from hirescope.functions.keys import job_hash
from hirescope.functions.salary import clean_salary, salary_bounds
from hirescope.functions.skills import normalize_skills, skills_with_fallback
from hirescope.functions.text import clean_text


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    values = ["  Data \t\n Analyst ", "Data Engineer", " ", None, "a　 b\u001fc",
              "x​y"]
    assert one_column(spark, values, clean_text) == [
        "Data Analyst", "Data Engineer", "", "", "a b c", "x​y"]


def test_clean_text_is_idempotent(spark):
    values = ["  a   b  ", "\tx\r\n", None, "plain"]
    once = one_column(spark, values, clean_text)
    assert one_column(spark, once, clean_text) == once


@pytest.mark.parametrize("text,city", [
    ("Bangalore, Karnataka", "bengaluru"), ("Pune / Bengaluru", "bengaluru"),
    ("Remote - Pune", "pune"), ("BOMBAY", "mumbai"), ("Hyderabad", "hyderabad"),
    ("Gurugram", "delhi ncr"), ("Concrete City", "delhi ncr"), ("Chennai", "chennai"),
    ("Fully Remote", "remote"), (" Kolkata ", "kolkata"), (None, ""),
])
def test_normalize_city(spark, text, city):
    assert one_column(spark, [text], normalize_city) == [city]


@pytest.mark.parametrize("text,c4,m5,order", [
    ("0-2 years", (0, 2), (0, 2), 1), ("2-5 years", (2, 5), (2, 5), 1),
    ("5 - 8 Yrs", (5, 8), (5, 8), 2), ("3–5 years", (3, 3), (3, 5), 2),
    ("3 to 5 years", (3, 3), (3, 3), 2), ("8+ years", (8, 13), (8, 13), 3),
    ("6 months", (6, 6), (6, 6), 3), ("10 years", (10, 10), (10, 10), 4),
    ("Fresher", (None, None), (None, None), 99), ("99999999999 years", (None, None), (None, None), 99),
])
def test_parse_experience(spark, text, c4, m5, order):
    df = spark.createDataFrame([(text,)], "v string")
    lo, hi = parse_experience(F.col("v"))
    lo2, hi2 = parse_experience(F.col("v"), HYPHEN_OR_EN_DASH)
    _, sort_order = experience_bracket(lo2)
    row = df.select(lo, hi, lo2, hi2, sort_order).first()
    assert (row[0], row[1]) == c4
    assert (row[2], row[3]) == m5
    assert row[4] == order


@pytest.mark.parametrize("text,undisclosed,bounds", [
    ("₹ 4,00,000 - 6,00,000 P.A.", False, (400000, 600000, 500000)),
    ("₹50,000 a month", False, (50000, 50000, 50000)),
    ("4.5-6.5 LPA", False, (45, 65, 55)),
    ("4,00,000 – 6,00,000", False, (400000600000, 400000600000, 400000600000)),
    ("Full-time 5,00,000", False, (0, 500000, 250000)),
    ("Negotiable", False, (0, 0, 0)),
    ("COMPETITIVE  salary", True, (0, 0, 0)),
    (None, True, (0, 0, 0)),
    ("1-12345678901234567", False, (1, 1, 1)),
    ("3-4", False, (3, 4, 3.5)),
])
def test_salary(spark, text, undisclosed, bounds):
    df = spark.createDataFrame([(text,)], "v string").select(clean_salary(F.col("v")).alias("s"))
    lo, hi, mid = salary_bounds(F.col("s"))
    row = df.select("s", lo, hi, mid).first()
    assert (row[0] == "Not Disclosed") == undisclosed
    assert tuple(float(x) for x in row[1:]) == tuple(float(b) for b in bounds)


@pytest.mark.parametrize("skills,description,expected", [
    ("SQL;; Python, sql , Power  BI", "Uses Spark", "power bi, python, sql"),
    ("dbt, AWS, Docker, Statistics", "", "aws, dbt, docker, statistics"),
    ("", "JavaScript and PostgreSQL", "javascript, postgresql"),
    (" ; , ", "PL/SQL, Power BI and Git", "git, power bi, sql"),
    (None, "Excellent, scalable MySQL", ""),
    (None, "java_script javaScript, sql2 git.", "git, javascript"),
    (None, "Power  BI", "power bi"),
])
def test_skills(spark, skills, description, expected):
    df = spark.createDataFrame([(skills, description)], "s string, d string")
    assert df.select(skills_with_fallback(F.col("s"), F.col("d"))).first()[0] == expected


def test_normalize_skills_ignores_order_case_and_space(spark):
    df = spark.createDataFrame([("B, a;A ,  c",), ("c;b,a",)], "s string")
    got = {r[0] for r in df.select(normalize_skills(F.col("s"))).collect()}
    assert got == {"a, b, c"}


def test_job_hash_ignores_case_and_whitespace(spark):
    df = spark.createDataFrame([("Data Analyst", "ACME", "pune", "2026-01-01"),
                                ("data analyst ", " acme", "pune", " 2026-01-01\t")],
                               "t string, c string, l string, d string")
    hashes = {r[0] for r in df.select(job_hash(F.col("t"), F.col("c"), F.col("l"), F.col("d"))).collect()}
    assert len(hashes) == 1
    import hashlib
    assert hashes == {hashlib.md5(b"data analyst|acme|pune|2026-01-01").hexdigest()}
