"""Column expressions shared by the jobs.

Each function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions only, so every rule runs inside whole-stage codegen
on the executors and can be reused in any projection.
"""
