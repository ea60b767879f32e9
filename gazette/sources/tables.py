"""Typed record tables stored as Parquet, one dataset per table.

A table named ``lpi`` lives at ``<folder>/lpi.parquet`` (a file or a dataset
directory). Tables are read with their declared schema, so no inference runs
and the types are fixed whatever wrote them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from gazette.schemas import FLATFILE_INPUTS, record_schema


class MissingTablesError(FileNotFoundError):
    """Raised when required record tables are absent; names all of them."""

    def __init__(self, missing: list[str], folder: str):
        self.missing = missing
        super().__init__(
            f"missing record tables in {folder}: {', '.join(missing)}"
        )


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, where: Column | str | None = None
) -> DataFrame:
    """Scan one record table, optionally with a predicate pushed to the scan."""
    df = spark.read.schema(record_schema(table)).parquet(table_path(folder, table))
    if where is not None:
        df = df.where(where)
    return df


def _try_read(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    try:
        return read_table(spark, folder, table)
    except AnalysisException:
        return None


def read_record_tables(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] = FLATFILE_INPUTS,
    where: dict[str, Column | str] | None = None,
) -> dict[str, DataFrame]:
    """Scan the named tables; fail naming every one that is missing."""
    found: dict[str, DataFrame] = {}
    missing: list[str] = []
    for table in tables:
        df = _try_read(spark, folder, table)
        if df is None:
            missing.append(table)
        else:
            found[table] = df
    if missing:
        raise MissingTablesError(missing, folder)
    for table, predicate in (where or {}).items():
        found[table] = found[table].where(predicate)
    return found


def required_inputs_check(
    spark: SparkSession, folder: str, tables: Iterable[str] = FLATFILE_INPUTS
) -> DataFrame:
    """One row per required table: present, and its row count.

    Fails, naming every absent table, when any is missing. Counting reads only
    Parquet footers.
    """
    rows = []
    missing = []
    for table in tables:
        df = _try_read(spark, folder, table)
        if df is None:
            missing.append(table)
            rows.append((table, False, None))
        else:
            rows.append((table, True, df.count()))
    if missing:
        raise MissingTablesError(missing, folder)
    return spark.createDataFrame(rows, "table_name STRING, present BOOLEAN, rows BIGINT")
