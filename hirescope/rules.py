"""Rule data used by the cleaning and warehouse steps.

These values define the meaning of the published tables, so they are kept
together here and passed to the column functions as parameters.
"""

from __future__ import annotations

# Ordered city rules: the first rule with a substring found in the cleaned,
# lower-cased location text decides the normalised city.
CITY_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("bangalore", "bengaluru"), "bengaluru"),
    (("pune",), "pune"),
    (("mumbai", "bombay"), "mumbai"),
    (("hyderabad",), "hyderabad"),
    (("delhi", "ncr", "noida", "gurgaon", "gurugram"), "delhi ncr"),
    (("chennai",), "chennai"),
    (("remote",), "remote"),
)

# State of a normalised city in the location dimension; any other city,
# unknown towns included, gets DEFAULT_STATE.
CITY_STATES: dict[str, str] = {
    "pune": "Maharashtra",
    "mumbai": "Maharashtra",
    "bengaluru": "Karnataka",
    "hyderabad": "Telangana",
    "delhi ncr": "Delhi",
    "chennai": "Tamil Nadu",
}
DEFAULT_STATE = "Remote"
REMOTE_CITY = "remote"
REMOTE_COUNTRY = "Global"
DEFAULT_COUNTRY = "India"

# Salary texts (compared lower-cased after cleaning) that mean "no pay shown".
SALARY_SENTINELS: tuple[str, ...] = (
    "not disclosed",
    "competitive salary",
    "disclosed later",
    "null",
)
NOT_DISCLOSED = "Not Disclosed"
CURRENCY = "INR"
# A salary part with more digits than this counts as missing.
SALARY_MAX_DIGITS = 16

# Skills searched for as whole words in a description when a posting has no tags.
DESCRIPTION_SKILLS: tuple[str, ...] = (
    "airflow", "aws", "azure", "dbt", "docker", "excel", "gcp", "git",
    "hadoop", "java", "javascript", "kubernetes", "postgresql", "power bi",
    "python", "scala", "snowflake", "spark", "sql", "tableau",
)

# Skill categories by exact lower-case skill name; anything else is DEFAULT_SKILL_CATEGORY.
SKILL_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Programming", ("python", "r", "scala", "java", "javascript", "c++", "julia")),
    ("Database", ("sql", "postgresql", "mysql", "oracle", "sql server", "pl/sql")),
    ("BI & Visualization", ("power bi", "tableau", "excel", "looker", "metabase",
                            "qlik", "google data studio", "reporting")),
    ("Data Engineering", ("dbt", "airflow", "spark", "hadoop", "kafka", "nifi",
                          "talend", "pentaho")),
    ("Cloud Infrastructure", ("aws", "azure", "gcp", "snowflake", "databricks",
                              "redshift", "bigquery", "cloud")),
    ("DevOps", ("docker", "kubernetes", "git", "jenkins", "ci/cd", "github actions")),
)
DEFAULT_SKILL_CATEGORY = "General"

# Employer industries by exact, case-sensitive name; every other name is DEFAULT_INDUSTRY.
INDUSTRIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("IT Services", ("TCS", "Infosys", "Wipro", "Cognizant", "Capgemini", "L&T Infotech")),
    ("Consulting", ("Deloitte", "PwC", "Accenture")),
    ("Fintech", ("Razorpay", "CRED", "PhonePe")),
    ("E-commerce & Logistics", ("Swiggy", "Zomato", "Flipkart")),
)
DEFAULT_INDUSTRY = "Technology"
STAGING_INDUSTRY = "Unknown"

# Experience brackets by minimum years: (upper bound inclusive, label, sort order).
EXPERIENCE_BRACKETS: tuple[tuple[int, str, int], ...] = (
    (2, "0-2 years (Entry)", 1),
    (5, "2-5 years (Junior)", 2),
    (8, "5-8 years (Mid-Senior)", 3),
)
TOP_BRACKET = ("8+ years (Lead/Principal)", 4)
UNSPECIFIED_BRACKET = ("Not Specified", 99)
ENTRY_BRACKET = EXPERIENCE_BRACKETS[0][1]
# Years added to n for an open-ended "n+" experience text.
OPEN_RANGE_YEARS = 5

# Calendar seeded into dim_date.
CALENDAR_START = "2025-01-01"
CALENDAR_END = "2030-12-31"

# Constant card fields of the two boards.
DEFAULT_JOB_TYPE = "Full-time"
UNKNOWN_SOURCE = "Unknown"
