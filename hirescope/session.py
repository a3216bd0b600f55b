"""Session settings shared by the jobs: run time and shared work folder."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

AS_OF_CONF = "hirescope.asOf"
AS_OF_ENV = "HIRESCOPE_AS_OF"


def resolve_as_of(spark: SparkSession, as_of=None) -> dt.datetime:
    """Run time used to fill missing posting days and scrape times.

    Taken from the argument, else the session setting ``hirescope.asOf``,
    else the environment variable HIRESCOPE_AS_OF, else the current time.
    """
    value = as_of
    if value is None:
        value = spark.conf.get(AS_OF_CONF, None)
    if value is None:
        value = os.environ.get(AS_OF_ENV)
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def configured_shared_folder(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder), if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``."""
    folder = configured_shared_folder(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job inside the shared work folder."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/hirescope/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
