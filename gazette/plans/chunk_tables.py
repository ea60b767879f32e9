"""Record tables stored by chunk of uprn, so that a chunk's build reads only its share.

A property is a parent if any blpu row names it, whatever chunk that row is in. The
named parents are therefore stored as a table of their own, by the parent's chunk.

Only the columns that the flat table is built from are stored. The others, such as
coordinates, are half of the data and stay in the record tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.functions.chunks import check_chunks, chunk_of
from gazette.functions.text import DELIVERY_FIELDS
from gazette.operators.properties import parent_keys
from gazette.plans.workspace import read_marker, write_marker
from gazette.schemas import record_schema
from gazette.sources.tables import table_path

_PARENTS, _CHUNKS = "named_parents", "_chunks"
# Columns that the build reads, of each table with a uprn.
BUILD_COLUMNS: dict[str, tuple[str, ...]] = {
    "blpu": ("uprn", "parent_uprn", "blpu_state", "postcode_locator", "addressbase_postal"),
    "lpi": (
        "uprn", "lpi_key", "language", "logical_status", "official_flag", "start_date", "end_date",
        "last_update_date", "level", "usrn",
        *[f"{p}_{c}" for p in ("sao", "pao") for c in ("text", "start_number", "start_suffix", "end_number", "end_suffix")],
    ),
    "delivery_point": ("uprn", "udprn", "postcode", "end_date", "last_update_date", *DELIVERY_FIELDS),
    "organisation": ("uprn", "org_key", "organisation", "legal_name", "start_date", "end_date"),
    "classification": ("uprn", "classification_code", "class_scheme", "end_date", "last_update_date"),
}
_PARENT_SCHEMA = T.StructType([T.StructField("parent_uprn", T.LongType())])


def write_chunk_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, num_chunks: int) -> None:
    """Store the flat table's inputs in a new folder, each split into ``num_chunks`` chunks.

    Rows without a uprn have no chunk and are left out; no address comes from them.
    Street descriptors belong to no property and stay whole.
    """
    check_chunks(num_chunks)
    parents = parent_keys(tables["blpu"]).select("parent_uprn")
    for name, table in {**tables, _PARENTS: parents}.items():
        key = next((c for c in ("uprn", "parent_uprn") if c in table.columns), None)
        if key is None:
            table.write.parquet(table_path(out_dir, name))
        else:
            rows = table.select(*BUILD_COLUMNS.get(name, table.columns)).where(F.col(key).isNotNull())
            rows = rows.withColumn("chunk_id", chunk_of(key, num_chunks))
            rows.write.partitionBy("chunk_id").parquet(table_path(out_dir, name))
    write_marker(spark, f"{out_dir}/{_CHUNKS}", {"num_chunks": num_chunks, "tables": sorted(tables)})


def read_chunk_tables(spark: SparkSession, folder: str, chunk_ids: Iterable[int]) -> dict[str, DataFrame]:
    """The inputs of some chunks' flat table rows; only these chunks' files are read.

    blpu also has a row for each of their properties that is named as a parent, with
    no other column set.
    """
    stored = read_marker(spark, f"{folder}/{_CHUNKS}")
    if stored is None:
        raise FileNotFoundError(f"{folder} holds no finished record tables by chunk")
    chunk_ids = sorted(set(chunk_ids))
    check_chunks(stored["num_chunks"], chunk_ids)

    def read(name: str, schema: T.StructType) -> DataFrame:
        split = T.StructType([*schema.fields, T.StructField("chunk_id", T.IntegerType())])
        rows = spark.read.schema(split).parquet(table_path(folder, name))
        return rows.where(F.col("chunk_id").isin(chunk_ids)).drop("chunk_id")

    tables = {}
    for name in stored["tables"]:
        schema = record_schema(name)
        schema = T.StructType([f for f in schema.fields if f.name in BUILD_COLUMNS.get(name, schema.fieldNames())])
        whole = "uprn" not in schema.fieldNames()
        tables[name] = spark.read.schema(schema).parquet(table_path(folder, name)) if whole else read(name, schema)
    tables["blpu"] = tables["blpu"].unionByName(read(_PARENTS, _PARENT_SCHEMA), allowMissingColumns=True)
    return tables
