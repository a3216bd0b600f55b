"""hirescope: a Spark-native job-posting analytics warehouse.

The package turns stored job-board listing pages and daily raw posting
batches into a keyed staging table, derives a star schema and trend marts
from it, and answers skill-demand, pay, location, employer and experience
questions with reports, KPI measures, dashboard datasets and data-quality
checks. Every step is a DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"
