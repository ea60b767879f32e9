"""Shared folders for job outputs and markers written with Spark itself."""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON record as a one-file dataset (any file system)."""
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value STRING").coalesce(
        1
    ).write.mode("overwrite").text(path)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The record written by ``write_marker``, or None when absent."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    if len(rows) != 1:
        return None
    return json.loads(rows[0]["value"])


def stage_table(spark: SparkSession, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    Cuts the lineage of an intermediate with several consumers: it is
    computed once, consumers scan only the columns they need, and a lost
    executor does not force the whole chain to be recomputed. With ``by``, the last
    column, each of its values gets a folder, so a filter on it reads no other rows.
    """
    path = new_run_folder(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


def staging(spark: SparkSession):
    """A ``keep`` hook for the flat table build that stages shared intermediates.

    Pass it as ``address_flatfile(tables, keep=staging(spark))`` so the address
    base and the historical candidates are computed once.
    """
    return lambda df, name: stage_table(spark, df, name)
