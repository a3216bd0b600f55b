"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one self-contained SELECT over the input tables registered
as views under their own names (raw_postings, staging_jobs, skill_seed,
listing_pages). They are an independent statement of the rules, used by
the tests to check the Spark jobs; they run at the fixed run time
``AS_OF``. Numbers are rounded with exact integer arithmetic so that both
engines agree to the last digit.
"""

from __future__ import annotations

from hirescope import rules

AS_OF = "2027-02-01 00:00:00"
AS_OF_DAY = AS_OF[:10]

WS = (r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")
WORD = r"[\p{L}\p{N}_]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def clean(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '{WS}', ' ', 'g'))"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}|{WS}$', '', 'g')"


def city(x: str) -> str:
    t = f"lower({clean(x)})"
    arms = []
    for needles, name in rules.CITY_RULES:
        cond = " OR ".join(f"contains({t}, {_q(n)})" for n in needles)
        arms.append(f"WHEN {cond} THEN {_q(name)}")
    return f"(CASE {' '.join(arms)} ELSE {t} END)"


def experience(x: str, dashes: str = "-") -> tuple[str, str]:
    t = clean(x)
    dash = "[" + dashes.replace("-", r"\-") + "]"
    rng = f"([0-9]+) *{dash} *([0-9]+)"
    plus = r"([0-9]+) *\+"
    num = "([0-9]+)"

    def ext(p: str, g: int) -> str:
        return f"TRY_CAST(regexp_extract({t}, '{p}', {g}) AS INTEGER)"

    low = (f"(CASE WHEN regexp_matches({t}, '{rng}') THEN {ext(rng, 1)} "
           f"WHEN regexp_matches({t}, '{plus}') THEN {ext(plus, 1)} ELSE {ext(num, 1)} END)")
    high = (f"(CASE WHEN regexp_matches({t}, '{rng}') THEN {ext(rng, 2)} "
            f"WHEN regexp_matches({t}, '{plus}') THEN TRY_CAST(TRY_CAST(regexp_extract({t}, '{plus}', 1) "
            f"AS BIGINT) + {rules.OPEN_RANGE_YEARS} AS INTEGER) ELSE {ext(num, 1)} END)")
    return low, high


def bracket(min_exp: str) -> tuple[str, str]:
    label = [f"WHEN {min_exp} IS NULL THEN {_q(rules.UNSPECIFIED_BRACKET[0])}"]
    order = [f"WHEN {min_exp} IS NULL THEN {rules.UNSPECIFIED_BRACKET[1]}"]
    for upper, name, so in rules.EXPERIENCE_BRACKETS:
        label.append(f"WHEN {min_exp} <= {upper} THEN {_q(name)}")
        order.append(f"WHEN {min_exp} <= {upper} THEN {so}")
    return (f"(CASE {' '.join(label)} ELSE {_q(rules.TOP_BRACKET[0])} END)",
            f"(CASE {' '.join(order)} ELSE {rules.TOP_BRACKET[1]} END)")


def norm_skills(x: str) -> str:
    pieces = f"string_split_regex(coalesce({x}, ''), '[,;]+')"
    cleaned = f"list_transform({pieces}, lambda p: lower({clean('p')}))"
    kept = f"list_filter({cleaned}, lambda p: p <> '')"
    return f"array_to_string(list_sort(list_distinct({kept})), ', ')"


def inferred_skills(desc: str) -> str:
    d = f"lower({clean(desc)})"
    arms = ", ".join(
        f"CASE WHEN regexp_matches({d}, '(^|[^\\p{{L}}\\p{{N}}_]){t}([^\\p{{L}}\\p{{N}}_]|$)') "
        f"THEN {_q(t)} END" for t in sorted(rules.DESCRIPTION_SKILLS))
    return f"array_to_string(list_sort(list_filter([{arms}], lambda x: x IS NOT NULL)), ', ')"


def skills_fallback(skills: str, desc: str) -> str:
    n = norm_skills(skills)
    return f"(CASE WHEN {n} <> '' THEN {n} ELSE {inferred_skills(desc)} END)"


def salary_text(x: str) -> str:
    t = clean(x)
    return (f"(CASE WHEN {t} = '' OR lower({t}) IN {_in(rules.SALARY_SENTINELS)} "
            f"THEN {_q(rules.NOT_DISCLOSED)} ELSE {t} END)")


def salary_parts(s: str) -> tuple[str, str, str]:
    digits = f"regexp_replace({s}, '[^0-9\\-]', '', 'g')"

    def part(n: int) -> str:
        p = f"split_part({digits}, '-', {n})"
        return (f"(CASE WHEN length({p}) BETWEEN 1 AND {rules.SALARY_MAX_DIGITS} "
                f"THEN CAST({p} AS DECIMAL(18,2)) END)")

    nd = f"{s} IN ({_q(rules.NOT_DISCLOSED)}, '')"
    low = f"(CASE WHEN {nd} THEN 0::DECIMAL(18,2) ELSE coalesce({part(1)}, 0::DECIMAL(18,2)) END)"
    high = (f"(CASE WHEN {nd} THEN 0::DECIMAL(18,2) ELSE coalesce({part(2)}, {part(1)}, "
            f"0::DECIMAL(18,2)) END)")
    mid = f"CAST(({low} + {high}) * 0.5 AS DECIMAL(18,2))"
    return low, high, mid


def category(x: str) -> str:
    arms = " ".join(f"WHEN {x} IN {_in(m)} THEN {_q(c)}" for c, m in rules.SKILL_CATEGORIES)
    return f"(CASE {arms} ELSE {_q(rules.DEFAULT_SKILL_CATEGORY)} END)"


def industry(x: str) -> str:
    arms = " ".join(f"WHEN {x} IN {_in(m)} THEN {_q(c)}" for c, m in rules.INDUSTRIES)
    return f"(CASE {arms} ELSE {_q(rules.DEFAULT_INDUSTRY)} END)"


def state(x: str) -> str:
    arms = " ".join(f"WHEN {x} = {_q(c)} THEN {_q(s)}" for c, s in rules.CITY_STATES.items())
    return f"(CASE {arms} ELSE {_q(rules.DEFAULT_STATE)} END)"


def pct(n: str, d: str) -> str:
    """n * 100 / d rounded half away from zero to two places, as double."""
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"sign({n}) * ((20000 * abs(CAST({n} AS HUGEINT)) + CAST({d} AS HUGEINT)) "
            f"// (2 * CAST({d} AS HUGEINT))) / 100.0 END)::DOUBLE")


def mean2(total: str, count: str) -> str:
    """total / count for a 2-decimal total, rounded half away from zero to cents."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({count}) IS NULL OR ({count}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
            f"sign({cents}) * ((2 * abs({cents}) + CAST({count} AS HUGEINT)) "
            f"// (2 * CAST({count} AS HUGEINT))) / 100.0 END)::DOUBLE")


TIE_ORDER_JOBS = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "staging_id", "job_title", "company_name", "city", "salary_raw", "experience_raw",
    "skills_raw", "job_description", "source", "posted_date"))

_low, _high, _mid = salary_parts("salary_raw")
_cal_start, _cal_end = rules.CALENDAR_START, rules.CALENDAR_END

# Staging views, jobs, skills, dimensions and marts as CTEs.
WAREHOUSE_CTES = f"""
stg_jobs AS (
  SELECT id AS staging_id, job_hash, title AS job_title, company AS company_name,
         location AS city, salary_raw, experience_raw, skills_raw,
         description AS job_description, source,
         coalesce(posted_date, DATE '{AS_OF_DAY}') AS posted_date,
         coalesce(scraped_at, TIMESTAMP '{AS_OF}') AS scraped_at
  FROM staging_jobs),
jobs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_hash
                                 ORDER BY scraped_at DESC NULLS LAST, {TIE_ORDER_JOBS}) AS rn
    FROM stg_jobs) WHERE rn = 1),
skill_rows AS (
  SELECT DISTINCT j.job_hash, j.posted_date, lower(trim(s.piece)) AS skill_name
  FROM jobs j, unnest(string_split(j.skills_raw, ',')) AS s(piece)
  WHERE j.skills_raw IS NOT NULL AND trim(j.skills_raw) <> '' AND trim(s.piece) <> ''),
skills AS (
  SELECT job_hash, posted_date, skill_name, {category('skill_name')} AS skill_category
  FROM skill_rows),
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year
  FROM generate_series(DATE '{_cal_start}', DATE '{_cal_end}', INTERVAL 1 DAY) AS t(d)),
dim_company AS (
  SELECT md5(company_name) AS company_key, company_name, {industry('company_name')} AS industry
  FROM (SELECT DISTINCT company_name FROM jobs
        WHERE company_name IS NOT NULL AND trim(company_name, ' ') <> '')),
dim_location AS (
  SELECT md5(city || '_' || CASE WHEN city = 'remote' THEN 'true' ELSE 'false' END) AS location_key,
         city, {state('city')} AS state,
         CASE WHEN city = 'remote' THEN 'Global' ELSE 'India' END AS country,
         city = 'remote' AS is_remote
  FROM (SELECT DISTINCT city FROM jobs WHERE city IS NOT NULL AND trim(city, ' ') <> '')),
dim_salary AS (
  SELECT md5(salary_raw) AS salary_key, salary_raw, {_low} AS min_salary, {_high} AS max_salary,
         {_mid} AS avg_salary, 'INR' AS currency
  FROM (SELECT DISTINCT salary_raw FROM jobs WHERE salary_raw IS NOT NULL)),
fact_jobs AS (
  SELECT md5(job_hash) AS job_key, job_hash, md5(company_name) AS company_key,
         md5(city || '_' || CASE WHEN city = 'remote' THEN 'true' ELSE 'false' END) AS location_key,
         CAST(strftime(posted_date, '%Y%m%d') AS INTEGER) AS date_key,
         md5(salary_raw) AS salary_key, 1 AS posting_count
  FROM jobs),
star AS (
  SELECT f.job_key, f.job_hash, j.job_title, c.company_name, c.industry, l.city, l.state,
         l.country, l.is_remote, d.full_date, d.year, d.quarter, d.month, s.salary_raw,
         s.min_salary, s.max_salary, s.avg_salary, f.posting_count
  FROM fact_jobs f
  LEFT JOIN dim_company c ON f.company_key = c.company_key
  LEFT JOIN dim_location l ON f.location_key = l.location_key
  LEFT JOIN calendar d ON f.date_key = d.date_key
  LEFT JOIN dim_salary s ON f.salary_key = s.salary_key
  LEFT JOIN jobs j ON f.job_hash IS NOT DISTINCT FROM j.job_hash),
mart_skill_trends AS (
  SELECT s.skill_name, s.skill_category, j.posted_date,
         CAST(month(j.posted_date) AS INTEGER) AS month, CAST(year(j.posted_date) AS INTEGER) AS year,
         count(*) AS skill_frequency
  FROM skills s JOIN jobs j ON s.job_hash = j.job_hash
  GROUP BY 1, 2, 3, 4, 5),
mart_salary_trends AS (
  SELECT j.job_title, j.company_name, j.city, j.posted_date,
         CAST(sum(s.min_salary) AS DOUBLE) / count(*) AS avg_min_salary,
         CAST(sum(s.max_salary) AS DOUBLE) / count(*) AS avg_max_salary,
         CAST(sum(s.avg_salary) AS DOUBLE) / count(*) AS avg_avg_salary,
         count(*) AS posting_count
  FROM jobs j JOIN dim_salary s ON md5(j.salary_raw) = s.salary_key
  WHERE s.avg_salary > 0
  GROUP BY 1, 2, 3, 4),
mart_location_trends AS (
  SELECT l.city, l.state, l.country, l.is_remote, j.posted_date, count(*) AS posting_count
  FROM jobs j JOIN dim_location l
    ON md5(j.city || '_' || CASE WHEN j.city = 'remote' THEN 'true' ELSE 'false' END) = l.location_key
  GROUP BY 1, 2, 3, 4, 5),
mart_company_hiring AS (
  SELECT c.company_name, c.industry, j.posted_date, count(*) AS posting_count
  FROM jobs j JOIN dim_company c ON md5(j.company_name) = c.company_key
  GROUP BY 1, 2, 3),
exp_parsed AS (
  SELECT j.job_hash, j.job_title, j.company_name, j.city, j.experience_raw, j.posted_date,
         CAST(month(j.posted_date) AS INTEGER) AS month, CAST(year(j.posted_date) AS INTEGER) AS year,
         {experience('j.experience_raw', '-–')[0]} AS min_exp,
         {experience('j.experience_raw', '-–')[1]} AS max_exp,
         s.min_salary, s.max_salary, s.avg_salary
  FROM jobs j LEFT JOIN dim_salary s ON md5(j.salary_raw) = s.salary_key),
experience_brackets AS (
  SELECT *, {bracket('min_exp')[0]} AS experience_bracket,
         CAST({bracket('min_exp')[1]} AS INTEGER) AS bracket_sort_order
  FROM exp_parsed),
mart_experience_trends AS (
  SELECT experience_bracket, bracket_sort_order, job_title, company_name, city, posted_date,
         month, year, min_exp, max_exp, avg_salary, count(*) AS posting_count,
         CAST(avg(avg_salary) AS DOUBLE) AS avg_salary_for_bracket,
         rank() OVER (PARTITION BY experience_bracket ORDER BY count(*) DESC) AS bracket_demand_rank
  FROM experience_brackets
  WHERE experience_bracket <> {_q(rules.UNSPECIFIED_BRACKET[0])}
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11),
monthly_skill AS (
  SELECT skill_name, skill_category, year, month, CAST(sum(skill_frequency) AS BIGINT) AS total_demand
  FROM mart_skill_trends GROUP BY 1, 2, 3, 4),
skill_growth AS (
  SELECT skill_name, skill_category, month, year, total_demand,
         coalesce(lag(total_demand) OVER (PARTITION BY skill_name ORDER BY year, month), 0)
           AS prev_month_demand
  FROM monthly_skill),
skill_growth_pct AS (
  SELECT *, CASE WHEN prev_month_demand = 0 THEN 0.0
                 ELSE {pct('total_demand - prev_month_demand', 'prev_month_demand')} END
              AS growth_rate_pct
  FROM skill_growth)
"""


def warehouse(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES.strip()}\n{select}"


def calendar_growth(monthly_cte: str, keys: list[str], value: str, prev: str) -> str:
    """Growth against the previous calendar month over (keys, y, m, v)."""
    k = ", ".join(keys)
    kk = (k + ", ") if keys else ""
    join_keys = "".join(f" AND c.{x} IS NOT DISTINCT FROM p.{x}" for x in keys)
    part = f"PARTITION BY {k}" if keys else ""
    sel_keys = "".join(f"coalesce(c.{x}, p.{x}) AS {x}, " for x in keys)
    return f"""
, cur AS (SELECT {kk}make_date(y, m, 1) AS ms, v FROM {monthly_cte}),
prv AS (SELECT {kk}CAST(ms + INTERVAL 1 MONTH AS DATE) AS ms, v AS p FROM cur),
both_ AS (
  SELECT {sel_keys}coalesce(c.ms, p.ms) AS ms, c.v, p.p
  FROM cur c FULL OUTER JOIN prv p ON c.ms = p.ms{join_keys}),
bounded AS (
  SELECT *, max(CASE WHEN v IS NOT NULL THEN ms END) OVER ({part}) AS last_ms FROM both_)
SELECT {kk}CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month,
       CAST(coalesce(v, 0) AS BIGINT) AS {value}, CAST(coalesce(p, 0) AS BIGINT) AS {prev},
       CASE WHEN coalesce(p, 0) = 0 THEN 0.0
            ELSE (coalesce(v, 0) - p) / CAST(p AS DOUBLE) END AS growth_ratio
FROM bounded WHERE ms <= last_ms
"""


RAW_COLUMNS = ("job_id, job_title, company_name, location, salary, experience_required, "
               "job_description, skills, job_type, posted_date, source, scraped_at, snapshot_date")

DROP_BROKEN_SQL = f"""
SELECT {RAW_COLUMNS} FROM raw_postings
WHERE job_title IS NOT NULL AND length(job_title) > 0
  AND company_name IS NOT NULL AND length(company_name) > 0
  AND location IS NOT NULL AND length(location) > 0
"""

CLEAN_TEXT_SQL = "SELECT " + ", ".join(
    f"{clean(c)} AS {c}" for c in RAW_COLUMNS.split(", ")[:-1]) + ", snapshot_date FROM raw_postings"

NORMALIZE_CITY_SQL = f"SELECT location, {city('location')} AS city FROM (SELECT DISTINCT location FROM raw_postings)"

_pe_low, _pe_high = experience("experience_required")
PARSE_EXPERIENCE_SQL = f"""
SELECT experience_required, {_pe_low} AS min_experience, {_pe_high} AS max_experience
FROM (SELECT DISTINCT experience_required FROM raw_postings)
"""

NORMALIZE_SKILLS_SQL = f"SELECT skills, {norm_skills('skills')} AS skills_clean FROM (SELECT DISTINCT skills FROM raw_postings)"

INFER_SKILLS_SQL = f"""
SELECT skills, job_description, {skills_fallback('skills', 'job_description')} AS skills_raw
FROM (SELECT DISTINCT skills, job_description FROM raw_postings)
"""

CLEAN_SALARY_SQL = f"SELECT salary, {salary_text('salary')} AS salary_raw FROM (SELECT DISTINCT salary FROM raw_postings)"


def _posted(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN '{AS_OF_DAY}' ELSE {x} END)"


EMPTY = "''"


def _hash(t: str, c: str, l: str, d: str) -> str:
    parts = ", ".join(f"lower({strip_ws(f'coalesce({p}, {EMPTY})')})"
                      for p in (t, c, l, d))
    return f"md5(concat_ws('|', {parts}))"


JOB_HASH_SQL = f"""
SELECT job_title, company_name, location, posted_date,
       {_hash(clean('job_title'), clean('company_name'), city('location'), _posted('posted_date'))} AS job_hash
FROM (SELECT DISTINCT job_title, company_name, location, posted_date FROM raw_postings)
"""

_tp_low, _tp_high = experience(clean("experience_required"))
def _transform_sql(extra: str = "") -> str:
    return f"""
SELECT coalesce(job_id, '') AS job_id,
       {_hash(clean('job_title'), clean('company_name'), city('location'), _posted('posted_date'))} AS job_hash,
       {clean('job_title')} AS title, {clean('company_name')} AS company,
       {city('location')} AS location, {salary_text('salary')} AS salary_raw,
       {clean('experience_required')} AS experience_raw,
       {skills_fallback('skills', 'job_description')} AS skills_raw,
       {clean('job_description')} AS description, coalesce(source, 'Unknown') AS source,
       {_posted('posted_date')} AS posted_date, coalesce(scraped_at, '') AS scraped_at,
       {_tp_low} AS min_experience, {_tp_high} AS max_experience{extra}
FROM raw_postings
WHERE job_title IS NOT NULL AND length(job_title) > 0
  AND company_name IS NOT NULL AND length(company_name) > 0
  AND location IS NOT NULL AND length(location) > 0
"""


TRANSFORM_POSTINGS_SQL = _transform_sql()

# Clean postings of every batch with their batch day, and the per-key history.
CLEAN_BATCHES_SQL = _transform_sql(", snapshot_date")
POSTING_HISTORY_SQL = f"""
SELECT job_hash, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1 AS INTEGER) AS days_listed,
       count(DISTINCT snapshot_date) AS batches_seen, count(*) AS sightings,
       count(DISTINCT salary_raw) AS salary_texts,
       count(DISTINCT snapshot_date) > 1 AS reposted,
       count(DISTINCT salary_raw) > 1 AS pay_changed
FROM ({CLEAN_BATCHES_SQL}) AS clean
GROUP BY job_hash
"""


# Daily batch quality: exact repeats are counted over whole cards.
_TS_T = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TS_SPACE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_SCRAPED = (f"(CASE WHEN regexp_full_match(scraped_at, '{_TS_T}') "
            f"OR regexp_full_match(scraped_at, '{_TS_SPACE}') "
            f"THEN try_cast(replace(scraped_at, 'T', ' ') AS TIMESTAMP) END)")
_KEPT = ("(job_title IS NOT NULL AND length(job_title) > 0 AND company_name IS NOT NULL "
         "AND length(company_name) > 0 AND location IS NOT NULL AND length(location) > 0)")
BATCH_QUALITY_SQL = f"""
WITH cards AS (
  SELECT snapshot_date, {RAW_COLUMNS.replace(', snapshot_date', '')},
         NOT {_KEPT} AS broken,
         CAST({_SCRAPED} AS DATE) < snapshot_date AS late,
         {_SCRAPED} IS NULL AS bad_scraped,
         posted_date IS NOT NULL AND posted_date <> ''
           AND (NOT regexp_full_match(posted_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                OR try_cast(posted_date AS DATE) IS NULL) AS bad_posted,
         CASE WHEN {_KEPT} THEN {_hash(clean('job_title'), clean('company_name'), city('location'), _posted('posted_date'))} END AS job_key
  FROM raw_postings
),
distinct_cards AS (
  SELECT snapshot_date, count(*) AS n
  FROM (SELECT DISTINCT {RAW_COLUMNS} FROM raw_postings) AS d
  GROUP BY snapshot_date
)
SELECT c.snapshot_date, count(*) AS raw_rows,
       count(*) FILTER (WHERE broken) AS broken_rows,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE bad_scraped) AS unparsed_scraped_at,
       count(*) FILTER (WHERE bad_posted) AS unparsed_posted_date,
       count(DISTINCT job_key) AS postings
FROM cards c JOIN distinct_cards d ON c.snapshot_date IS NOT DISTINCT FROM d.snapshot_date
GROUP BY c.snapshot_date
"""

STG_JOBS_SQL = warehouse("SELECT * FROM stg_jobs")
STG_COMPANIES_SQL = """
SELECT DISTINCT trim(company, ' ') AS company_name, 'Unknown' AS industry FROM staging_jobs
WHERE company IS NOT NULL AND trim(company, ' ') <> ''
"""
STG_LOCATIONS_SQL = """
SELECT DISTINCT lower(trim(location, ' ')) AS city, lower(trim(location, ' ')) = 'remote' AS is_remote
FROM staging_jobs WHERE location IS NOT NULL AND trim(location, ' ') <> ''
"""
STG_SKILLS_SQL = """
SELECT DISTINCT lower(trim(s.piece, ' ')) AS skill_name
FROM staging_jobs, unnest(string_split(skills_raw, ',')) AS s(piece)
WHERE skills_raw IS NOT NULL AND trim(skills_raw, ' ') <> '' AND trim(s.piece, ' ') <> ''
"""
INT_DEDUPLICATE_JOBS_SQL = warehouse("SELECT * FROM jobs")
INT_SKILLS_EXPLODED_SQL = warehouse("SELECT job_hash, skill_name, skill_category FROM skills")
DIM_COMPANY_SQL = warehouse("SELECT * FROM dim_company")
DIM_LOCATION_SQL = warehouse("SELECT * FROM dim_location")
DIM_SKILL_SQL = warehouse(
    "SELECT DISTINCT md5(skill_name) AS skill_key, skill_name, skill_category FROM skills")
DIM_SALARY_SQL = warehouse("SELECT * FROM dim_salary")
FACT_JOBS_SQL = warehouse("SELECT * FROM fact_jobs")
STAR_JOIN_SQL = warehouse("SELECT * FROM star")
MART_SKILL_TRENDS_SQL = warehouse("SELECT * FROM mart_skill_trends")
MART_SALARY_TRENDS_SQL = warehouse("SELECT * FROM mart_salary_trends")
MART_LOCATION_TRENDS_SQL = warehouse("SELECT * FROM mart_location_trends")
MART_COMPANY_HIRING_SQL = warehouse("SELECT * FROM mart_company_hiring")
EXPERIENCE_BRACKETS_SQL = warehouse("""
SELECT job_hash, job_title, company_name, city, experience_raw, posted_date, month, year, min_exp,
       max_exp, min_salary, max_salary, avg_salary, experience_bracket, bracket_sort_order
FROM experience_brackets""")
MART_EXPERIENCE_TRENDS_SQL = warehouse("SELECT * FROM mart_experience_trends")

TOP_SKILLS_SQL = warehouse("""
SELECT skill_name, skill_category, CAST(sum(skill_frequency) AS BIGINT) AS demand_frequency
FROM mart_skill_trends GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC, 2 ASC LIMIT 15""")
TOP_SKILLS_BRIEF_SQL = warehouse("""
SELECT skill_name, CAST(sum(skill_frequency) AS BIGINT) AS demand_frequency
FROM mart_skill_trends GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10""")
SKILL_MOM_GROWTH_SQL = warehouse("""
SELECT skill_name, skill_category, month, year, total_demand, prev_month_demand, growth_rate_pct
FROM skill_growth_pct""")
FASTEST_GROWING_SKILLS_SQL = warehouse("""
SELECT skill_name, month, year, total_demand, prev_month_demand AS prev_demand,
       growth_rate_pct AS growth_pct,
       row_number() OVER (ORDER BY growth_rate_pct DESC, skill_name, year, month) AS growth_rank
FROM skill_growth_pct WHERE growth_rate_pct > 0
ORDER BY growth_rank LIMIT 10""")
_median_rows = """
med AS (SELECT avg_salary, row_number() OVER (ORDER BY avg_salary) AS rn, count(*) OVER () AS n
        FROM dim_salary WHERE avg_salary > 0)"""
SALARY_BENCHMARK_SQL = warehouse(f"""
, {_median_rows.strip()},
mid AS (SELECT CAST((min(avg_salary) + max(avg_salary)) * 500 AS HUGEINT) AS m1000 FROM med
        WHERE rn IN ((n + 1) // 2, n // 2 + 1)),
agg AS (SELECT sum(avg_salary) AS s, count(*) AS c, min(min_salary) AS lo, max(max_salary) AS hi
        FROM dim_salary WHERE avg_salary > 0)
SELECT {mean2('s', 'c')} AS average_salary_inr,
       ((SELECT m1000 FROM mid) + 5) // 10 / 100.0 AS median_salary_inr,
       CAST(lo AS DOUBLE) AS minimum_salary_inr, CAST(hi AS DOUBLE) AS maximum_salary_inr
FROM agg""").replace("WITH \n, ", "WITH ").replace(")\n, med", "),\nmed")
CITY_RANKING_SQL = warehouse("""
SELECT city, state, is_remote, CAST(sum(posting_count) AS BIGINT) AS total_postings,
       rank() OVER (ORDER BY sum(posting_count) DESC) AS city_rank
FROM mart_location_trends GROUP BY 1, 2, 3""")
COMPANY_RANKING_SQL = warehouse("""
SELECT * FROM (
  SELECT company_name, industry, CAST(sum(posting_count) AS BIGINT) AS total_postings,
         rank() OVER (ORDER BY sum(posting_count) DESC) AS company_rank
  FROM mart_company_hiring GROUP BY 1, 2)
ORDER BY total_postings DESC, company_name ASC LIMIT 20""")
# The mart's means are doubles; each is read as its shortest decimal text (as
# Spark converts a double to a decimal) before the exact average.
SALARY_BY_ROLE_CITY_SQL = warehouse("""
SELECT job_title, city,
       (sign(sum(CAST(CAST(CAST(avg_avg_salary AS VARCHAR) AS DECIMAL(28,6)) * 1000000 AS HUGEINT)))
        * ((2 * abs(sum(CAST(CAST(CAST(avg_avg_salary AS VARCHAR) AS DECIMAL(28,6)) * 1000000 AS HUGEINT)))
            + CAST(count(*) AS HUGEINT) * 10000)
           // (2 * CAST(count(*) AS HUGEINT) * 10000)) / 100.0)::DOUBLE AS avg_salary,
       round(max(avg_max_salary), 2) AS max_salary, CAST(sum(posting_count) AS BIGINT) AS total_postings
FROM mart_salary_trends WHERE avg_avg_salary > 0 GROUP BY 1, 2""")
REMOTE_SPLIT_SQL = warehouse(f"""
, t AS (SELECT is_remote, CAST(sum(posting_count) AS BIGINT) AS total_postings FROM mart_location_trends GROUP BY 1)
SELECT CASE WHEN is_remote THEN 'Remote' ELSE 'On-site' END AS work_type, total_postings,
       {pct('total_postings', '(SELECT sum(total_postings) FROM t)')} AS percentage
FROM t""")
EXPERIENCE_DISTRIBUTION_SQL = warehouse(f"""
, b AS (SELECT experience_bracket, bracket_sort_order, CAST(sum(posting_count) AS BIGINT) AS total_postings,
              sum(avg_salary) AS s, count(avg_salary) AS c
       FROM mart_experience_trends GROUP BY 1, 2)
SELECT experience_bracket, bracket_sort_order, total_postings,
       {mean2('s', 'c')} AS avg_salary_for_bracket,
       {pct('total_postings', '(SELECT sum(total_postings) FROM b)')} AS bracket_percentage
FROM b""")
ENTRY_LEVEL_SHARE_SQL = warehouse(f"""
, e AS (SELECT sum(CASE WHEN experience_bracket = {_q(rules.ENTRY_BRACKET)} THEN posting_count END)
               AS entry_jobs, sum(posting_count) AS total_jobs FROM mart_experience_trends)
SELECT CAST(entry_jobs AS BIGINT) AS entry_jobs, CAST(total_jobs AS BIGINT) AS total_jobs,
       {pct('entry_jobs', 'total_jobs')} AS entry_level_percentage FROM e""")
CITY_REMOTE_SHARE_SQL = warehouse(f"""
SELECT city, CAST(sum(posting_count) AS BIGINT) AS job_postings_count,
       {pct('sum(CAST(is_remote AS INTEGER))', 'count(*)')} AS remote_jobs_percentage
FROM mart_location_trends GROUP BY 1""")
SKILL_ACTIVE_DAYS_SQL = warehouse(
    "SELECT skill_name, count(*) AS active_days FROM mart_skill_trends GROUP BY 1")
CITY_ACTIVE_DAYS_SQL = warehouse(
    "SELECT city, count(*) AS active_days FROM mart_location_trends GROUP BY 1")
AVERAGE_SALARY_ALL_SQL = warehouse(
    "SELECT CAST(sum(avg_salary) AS DOUBLE) / nullif(count(*), 0) AS average_salary FROM dim_salary")

KPI_TOTAL_JOBS_SQL = warehouse("SELECT count(*) AS total_jobs FROM fact_jobs")
KPI_REMOTE_RATIO_SQL = warehouse("""
SELECT coalesce(count(*) FILTER (WHERE is_remote) / nullif(CAST(count(*) AS DOUBLE), 0), 0.0)
       AS remote_ratio FROM star""")
KPI_JOB_GROWTH_SQL = warehouse(
    ", monthly AS (SELECT year AS y, month AS m, count(*) AS v FROM star "
    "WHERE full_date IS NOT NULL GROUP BY 1, 2)"
    + calendar_growth("monthly", [], "total_jobs", "prev_jobs"))
_in_cal = f"posted_date BETWEEN DATE '{_cal_start}' AND DATE '{_cal_end}'"
KPI_SKILL_GROWTH_SQL = warehouse(
    f", monthly AS (SELECT year AS y, month AS m, sum(skill_frequency) AS v FROM mart_skill_trends "
    f"WHERE {_in_cal} GROUP BY 1, 2)"
    + calendar_growth("monthly", [], "demand", "prev_demand"))
KPI_MEDIAN_SALARY_SQL = warehouse("""
, med AS (SELECT avg_salary, row_number() OVER (ORDER BY avg_salary) AS rn, count(*) OVER () AS n
          FROM dim_salary)
SELECT (SELECT CAST(min(avg_salary) + max(avg_salary) AS DOUBLE) / 2 FROM med
        WHERE rn IN ((n + 1) // 2, n // 2 + 1)) AS median_salary""")
KPI_HIGHEST_SALARY_SQL = warehouse("SELECT max(max_salary) AS highest_salary FROM dim_salary")
KPI_ENTRY_RATIO_SQL = warehouse(f"""
SELECT coalesce(sum(CASE WHEN experience_bracket = {_q(rules.ENTRY_BRACKET)} THEN posting_count END)
                / nullif(CAST(sum(posting_count) AS DOUBLE), 0), 0.0) AS entry_ratio
FROM mart_experience_trends""")
KPI_TOP_COMPANY_SQL = warehouse("""
SELECT company_name FROM mart_company_hiring GROUP BY 1
ORDER BY sum(posting_count) DESC, company_name ASC LIMIT 1""")
KPI_TOP_SKILL_SQL = warehouse("""
SELECT skill_name FROM mart_skill_trends GROUP BY 1
ORDER BY sum(skill_frequency) DESC, skill_name ASC LIMIT 1""")
KPI_TOP_CITY_SQL = warehouse("""
SELECT city FROM mart_location_trends GROUP BY 1 ORDER BY sum(posting_count) DESC, city ASC LIMIT 1""")
KPI_FASTEST_SKILL_SQL = warehouse("""
SELECT skill_name, year, month, growth_rate_pct AS growth_pct FROM skill_growth_pct
WHERE growth_rate_pct > 0 ORDER BY growth_rate_pct DESC, skill_name, year, month LIMIT 1""")

HIRING_TREND_SQL = warehouse("""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month, count(*) AS total_jobs
FROM star GROUP BY ROLLUP (year, quarter, month)""")
INDUSTRY_MIX_SQL = warehouse("""
SELECT industry, count(*) AS total_jobs,
       count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM star GROUP BY 1""")
_months = ", ".join(f"max(CASE WHEN month = {m} THEN val END) AS m{m:02d}" for m in range(1, 13))
SKILL_DEMAND_HEATMAP_SQL = warehouse(f"""
, monthly AS (SELECT skill_category, skill_name, year, month, CAST(sum(skill_frequency) AS BIGINT) AS val
              FROM mart_skill_trends GROUP BY 1, 2, 3, 4)
SELECT skill_category, skill_name, year, {_months} FROM monthly GROUP BY 1, 2, 3""")
SKILL_GROWTH_HEATMAP_SQL = warehouse(
    f", monthly AS (SELECT skill_category, skill_name, year AS y, month AS m, sum(skill_frequency) AS v "
    f"FROM mart_skill_trends WHERE {_in_cal} GROUP BY 1, 2, 3, 4), growth AS ("
    + calendar_growth("monthly", ["skill_category", "skill_name"], "demand", "prev_demand")
    .replace("\n, cur AS", "WITH cur AS")
    + f")\nSELECT skill_category, skill_name, year, "
    + _months.replace("val", "growth_ratio") + " FROM growth GROUP BY 1, 2, 3")
CATEGORY_GROWTH_TREND_SQL = warehouse(
    f", monthly AS (SELECT skill_category, year AS y, month AS m, sum(skill_frequency) AS v "
    f"FROM mart_skill_trends WHERE {_in_cal} GROUP BY 1, 2, 3)"
    + calendar_growth("monthly", ["skill_category"], "demand", "prev_demand"))
SALARY_BY_ROLE_SQL = warehouse("""
, d AS (SELECT job_title, avg_salary, max_salary FROM star WHERE avg_salary > 0),
ranked AS (SELECT job_title, avg_salary,
                  row_number() OVER (PARTITION BY job_title ORDER BY avg_salary) AS rn,
                  count(*) OVER (PARTITION BY job_title) AS n FROM d),
med AS (SELECT job_title, CAST(min(avg_salary) + max(avg_salary) AS DOUBLE) / 2 AS median_salary
        FROM ranked
        WHERE rn IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1),
stats AS (SELECT job_title, CAST(sum(avg_salary) AS DOUBLE) / count(*) AS avg_salary,
                 CAST(max(max_salary) AS DOUBLE) AS highest_salary FROM d GROUP BY 1),
titles AS (SELECT DISTINCT job_title FROM star)
SELECT t.job_title, s.avg_salary, m.median_salary, s.highest_salary
FROM titles t LEFT JOIN stats s ON t.job_title IS NOT DISTINCT FROM s.job_title
LEFT JOIN med m ON t.job_title IS NOT DISTINCT FROM m.job_title""")
_disclosed_mean = ("CAST(sum(avg_salary) FILTER (WHERE avg_salary > 0) AS DOUBLE) "
                   "/ nullif(count(*) FILTER (WHERE avg_salary > 0), 0)")
SALARY_BY_CITY_SQL = warehouse(f"""
SELECT city, CASE WHEN is_remote THEN 'Remote' WHEN NOT is_remote THEN 'On-site' END AS work_type,
       {_disclosed_mean} AS avg_salary FROM star GROUP BY 1, 2""")
SALARY_BY_COMPANY_SQL = warehouse(f"""
SELECT company_name, {_disclosed_mean} AS avg_salary, CAST(max(max_salary) AS DOUBLE) AS highest_salary,
       count(*) AS total_jobs FROM star GROUP BY 1""")
JOBS_BY_CITY_SQL = warehouse(
    "SELECT city, state, country, count(*) AS total_jobs FROM star GROUP BY 1, 2, 3")
EXPERIENCE_VS_SALARY_SQL = warehouse(
    f"SELECT min_exp, job_title, {_disclosed_mean} AS avg_salary FROM experience_brackets GROUP BY 1, 2")
SALARY_DISTRIBUTION_SQL = warehouse(
    "SELECT min_salary, max_salary, count(*) AS total_jobs FROM star GROUP BY 1, 2")

CHECK_NOT_NULL_SQL = warehouse("""
SELECT job_key, column_name FROM (
  SELECT job_key, 'company_key' AS column_name FROM fact_jobs WHERE company_key IS NULL
  UNION ALL SELECT job_key, 'location_key' FROM fact_jobs WHERE location_key IS NULL
  UNION ALL SELECT job_key, 'date_key' FROM fact_jobs WHERE date_key IS NULL
  UNION ALL SELECT job_key, 'salary_key' FROM fact_jobs WHERE salary_key IS NULL)""")
CHECK_RELATIONSHIPS_SQL = warehouse("""
SELECT job_key, 'company_key' AS column_name, company_key AS key_value FROM fact_jobs
  WHERE company_key IS NOT NULL AND company_key NOT IN (SELECT company_key FROM dim_company)
UNION ALL SELECT job_key, 'location_key', location_key FROM fact_jobs
  WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)
UNION ALL SELECT job_key, 'date_key', CAST(date_key AS VARCHAR) FROM fact_jobs
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar)
UNION ALL SELECT job_key, 'salary_key', salary_key FROM fact_jobs
  WHERE salary_key IS NOT NULL AND salary_key NOT IN (SELECT salary_key FROM dim_salary)""")
_unique_pairs = [("raw_data.dim_date", "calendar", "date_key"),
                 ("stg_companies", "stg_companies_v", "company_name"),
                 ("stg_skills", "stg_skills_v", "skill_name"),
                 ("int_deduplicate_jobs", "jobs", "job_hash"),
                 ("dim_company", "dim_company", "company_key"),
                 ("dim_location", "dim_location", "location_key"),
                 ("dim_skill", "dim_skill_v", "skill_key"),
                 ("dim_date", "calendar", "date_key"),
                 ("dim_salary", "dim_salary", "salary_key"),
                 ("fact_jobs", "fact_jobs", "job_key")]
_extra_views = (
    ", stg_companies_v AS (" + STG_COMPANIES_SQL.strip() + ")"
    ", stg_skills_v AS (" + STG_SKILLS_SQL.strip() + ")"
    ", stg_locations_v AS (" + STG_LOCATIONS_SQL.strip() + ")"
    ", dim_skill_v AS (SELECT DISTINCT md5(skill_name) AS skill_key, skill_name, skill_category FROM skills)")
CHECK_UNIQUE_SQL = warehouse(_extra_views + "\n" + "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
    f"count(*) AS n FROM {view} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for rel, view, col in _unique_pairs))
_nn = [("staging_jobs", "staging_jobs", ("job_hash",)),
       ("raw_data.dim_date", "calendar", ("date_key",)),
       ("stg_jobs", "stg_jobs", ("job_hash", "posted_date")),
       ("stg_companies", "stg_companies_v", ("company_name",)),
       ("stg_locations", "stg_locations_v", ("city",)),
       ("stg_skills", "stg_skills_v", ("skill_name",)),
       ("int_deduplicate_jobs", "jobs", ("job_hash",)),
       ("int_skills_exploded", "skills", ("job_hash", "skill_name")),
       ("dim_company", "dim_company", ("company_key",)),
       ("dim_location", "dim_location", ("location_key",)),
       ("dim_skill", "dim_skill_v", ("skill_key",)),
       ("dim_date", "calendar", ("date_key",)),
       ("dim_salary", "dim_salary", ("salary_key",)),
       ("fact_jobs", "fact_jobs", ("job_key", "company_key", "location_key", "date_key", "salary_key")),
       ("mart_experience_trends", "mart_experience_trends", ("experience_bracket", "posting_count"))]
_nn_sql = [f"SELECT '{rel}' AS relation, '{c}' AS column_name, 'not_null' AS check_name, "
           f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {view}"
           for rel, view, cols in _nn for c in cols]
_uq_sql = [f"SELECT '{rel}', '{col}', 'unique', (SELECT count(*) FROM (SELECT {col} FROM {view} "
           f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
           for rel, view, col in _unique_pairs]
_rel_sql = [
    "SELECT 'fact_jobs', 'company_key', 'relationships', count(*) FROM fact_jobs WHERE company_key "
    "IS NOT NULL AND company_key NOT IN (SELECT company_key FROM dim_company)",
    "SELECT 'fact_jobs', 'location_key', 'relationships', count(*) FROM fact_jobs WHERE location_key "
    "IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)",
    "SELECT 'fact_jobs', 'date_key', 'relationships', count(*) FROM fact_jobs WHERE date_key "
    "IS NOT NULL AND date_key NOT IN (SELECT date_key FROM calendar)",
    "SELECT 'fact_jobs', 'salary_key', 'relationships', count(*) FROM fact_jobs WHERE salary_key "
    "IS NOT NULL AND salary_key NOT IN (SELECT salary_key FROM dim_salary)",
]
QUALITY_REPORT_SQL = warehouse(_extra_views + "\n" + "\nUNION ALL ".join(_nn_sql + _uq_sql + _rel_sql))

_exec_parts = {
    "total_jobs": "(SELECT count(*) FROM fact_jobs)",
    "average_salary": "(SELECT CAST(sum(avg_salary) AS DOUBLE) / nullif(count(*), 0) FROM dim_salary)",
    "remote_ratio": "(SELECT coalesce(count(*) FILTER (WHERE is_remote) / "
                    "nullif(CAST(count(*) AS DOUBLE), 0), 0.0) FROM star)",
    "entry_ratio": f"(SELECT coalesce(sum(CASE WHEN experience_bracket = {_q(rules.ENTRY_BRACKET)} "
                   "THEN posting_count END) / nullif(CAST(sum(posting_count) AS DOUBLE), 0), 0.0) "
                   "FROM mart_experience_trends)",
    "top_company": "(SELECT company_name FROM mart_company_hiring GROUP BY 1 "
                   "ORDER BY sum(posting_count) DESC, company_name LIMIT 1)",
    "top_skill": "(SELECT skill_name FROM mart_skill_trends GROUP BY 1 "
                 "ORDER BY sum(skill_frequency) DESC, skill_name LIMIT 1)",
    "top_city": "(SELECT city FROM mart_location_trends GROUP BY 1 "
                "ORDER BY sum(posting_count) DESC, city LIMIT 1)",
    "fastest_skill": "(SELECT skill_name FROM skill_growth_pct WHERE growth_rate_pct > 0 "
                     "ORDER BY growth_rate_pct DESC, skill_name, year, month LIMIT 1)",
    "latest_job_growth": "(SELECT growth_ratio FROM job_growth ORDER BY year DESC, month DESC LIMIT 1)",
}
EXECUTIVE_OVERVIEW_SQL = warehouse(
    ", monthly AS (SELECT year AS y, month AS m, count(*) AS v FROM star "
    "WHERE full_date IS NOT NULL GROUP BY 1, 2), job_growth AS ("
    + calendar_growth("monthly", [], "total_jobs", "prev_jobs").replace("\n, cur AS", "WITH cur AS")
    + ")\nSELECT " + ", ".join(f"{v} AS {k}" for k, v in _exec_parts.items()))
