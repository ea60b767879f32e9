"""Write the flat table as N hash chunks of uprn, and replace chosen chunks.

Every write goes to a folder of its own, ``build=<id>/chunk_id=<k>``, below the
dataset. A record under ``_build`` then names the build that holds each chunk, and
readers follow the latest record that covers all chunks. So a table stays as it
was until its replacement is written whole; a write that fails leaves nothing but
files that no reader looks at. Folders of builds that the latest record no longer
names may be deleted once nobody reads them (``builds_in_use``).

Building in groups of chunks (``chunks_per_job``) makes a long build resumable:
each finished group is recorded, and a restart skips it.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.functions.chunks import check_chunks, chunk_of
from gazette.schemas import FLATFILE_COLUMNS, FLATFILE_SCHEMA

MARKER = "_build"
COUNTS = "_variant_counts"
COMPRESSION = "zstd"
#: Part of the name of every kept flat table; raise it when the same inputs give other rows.
BUILD_VERSION = 3

_CHUNK, _BUILD = T.StructField("chunk_id", T.IntegerType(), True), T.StructField("build", T.StringType(), True)
STORED_SCHEMA = T.StructType([*FLATFILE_SCHEMA.fields, _BUILD, _CHUNK])
COUNTS_SCHEMA = T.StructType([T.StructField("uprn", T.LongType()), T.StructField("variant_count", T.LongType()), _BUILD, _CHUNK])

#: The flat table, or a function that gives its rows for some chunks.
Flat = DataFrame | Callable[[list[int]], DataFrame]


class IncompleteFlatfileError(FileNotFoundError):
    """Raised when a flat table dataset is missing or not completely written."""


def _is_whole(state: dict) -> bool:
    return len(state["builds"]) == state["num_chunks"]


def _states(spark: SparkSession, pattern: str) -> dict[str, list[dict]]:
    """The records of all datasets that match a path pattern, oldest first."""
    try:
        rows = spark.read.text(f"{pattern}/{MARKER}").select("_metadata.file_path", "value").collect()
    except AnalysisException:
        return {}
    found: dict[str, list[dict]] = {}
    for row in rows:
        found.setdefault(row["file_path"].split(f"/{MARKER}/")[0], []).append(json.loads(row["value"]))
    return {path: sorted(states, key=lambda s: s["version"]) for path, states in found.items()}


def _history(spark: SparkSession, out_dir: str) -> list[dict]:
    return next(iter(_states(spark, out_dir.rstrip("/")).values()), [])


def _record(spark: SparkSession, out_dir: str, num_chunks: int, builds: dict[str, str]) -> None:
    version = max((s["version"] for s in _history(spark, out_dir)), default=0) + 1
    text = json.dumps({"version": version, "num_chunks": num_chunks, "builds": builds}, sort_keys=True)
    spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.mode("append").text(f"{out_dir}/{MARKER}")


def build_state(spark: SparkSession, out_dir: str) -> dict | None:
    """Chunk count and finished chunks of the latest build, whole or not."""
    history = _history(spark, out_dir)
    if not history:
        return None
    return {"num_chunks": history[-1]["num_chunks"], "complete": sorted(map(int, history[-1]["builds"]))}


def _readable(spark: SparkSession, out_dir: str) -> dict:
    whole = [s for s in _history(spark, out_dir) if _is_whole(s)]
    if not whole:
        raise IncompleteFlatfileError(f"{out_dir} is not a finished flat table")
    return whole[-1]


def builds_in_use(spark: SparkSession, out_dir: str) -> list[str]:
    """The builds whose folders readers of the dataset need."""
    return sorted(set(_readable(spark, out_dir)["builds"].values()))


def is_complete(spark: SparkSession, out_dir: str, num_chunks: int | None = None) -> bool:
    """Whether the latest build is whole and has ``num_chunks`` chunks."""
    history = _history(spark, out_dir)
    return bool(history) and _is_whole(history[-1]) and num_chunks in (None, history[-1]["num_chunks"])


def with_chunk(flat: DataFrame, num_chunks: int) -> DataFrame:
    return flat.withColumn("chunk_id", chunk_of("uprn", num_chunks))


def _write_chunks(spark: SparkSession, flat: Flat, out_dir: str, num_chunks: int, chunk_ids: list[int]) -> dict[str, str]:
    """Write some chunks and their variants per property as a new build: chunk to build."""
    build = f"b{uuid.uuid4().hex[:12]}"
    rows = flat(chunk_ids) if callable(flat) else flat
    rows = with_chunk(rows.select(*FLATFILE_COLUMNS), num_chunks)
    if len(chunk_ids) < num_chunks:
        rows = rows.where(F.col("chunk_id").isin(chunk_ids))
    path = f"{out_dir}/build={build}"
    rows.sortWithinPartitions("chunk_id", "uprn").write.option("compression", COMPRESSION).partitionBy("chunk_id").parquet(path)
    written = spark.read.schema(T.StructType([*FLATFILE_SCHEMA.fields, _CHUNK])).parquet(path)
    counts = written.groupBy("chunk_id", "uprn").agg(F.count(F.lit(1)).alias("variant_count"))
    counts.write.option("compression", COMPRESSION).partitionBy("chunk_id").parquet(f"{out_dir}/{COUNTS}/build={build}")
    return {str(c): build for c in chunk_ids}


def write_flatfile(
    spark: SparkSession,
    flat: Flat,
    out_dir: str,
    num_chunks: int = 1,
    force: bool = False,
    chunks_per_job: int | None = None,
) -> dict:
    """Write ``flat`` as ``num_chunks`` disjoint chunks whose union is the table.

    Skips chunks already complete for the same chunk count unless ``force``.
    A different chunk count, or ``force``, writes the whole dataset anew; until
    that is finished, readers see the table as it was. Given as a function,
    ``flat`` is asked for the rows of each group of chunks in turn.
    """
    check_chunks(num_chunks)
    out_dir = out_dir.rstrip("/")
    history = _history(spark, out_dir)
    resumes = history and not force and history[-1]["num_chunks"] == num_chunks
    builds = dict(history[-1]["builds"]) if resumes else {}
    todo = [c for c in range(num_chunks) if str(c) not in builds]
    size = chunks_per_job or num_chunks
    for start in range(0, len(todo), size):
        builds |= _write_chunks(spark, flat, out_dir, num_chunks, todo[start : start + size])
        _record(spark, out_dir, num_chunks, builds)
    return build_state(spark, out_dir)


def rebuild_chunks(
    spark: SparkSession,
    flat: Flat,
    out_dir: str,
    num_chunks: int,
    chunk_ids: Iterable[int],
) -> DataFrame:
    """Recompute and replace exactly the chunks ``chunk_ids`` of a finished dataset.

    Returns the rows now stored in those chunks, with ``chunk_id``.
    """
    chunk_ids = sorted(set(chunk_ids))
    check_chunks(num_chunks, chunk_ids)
    out_dir = out_dir.rstrip("/")
    if not is_complete(spark, out_dir, num_chunks):
        raise IncompleteFlatfileError(
            f"{out_dir} is not a finished flat table of {num_chunks} chunks"
        )
    if chunk_ids:
        builds = _readable(spark, out_dir)["builds"]
        _record(spark, out_dir, num_chunks, builds | _write_chunks(spark, flat, out_dir, num_chunks, chunk_ids))
    return read_chunks(spark, out_dir).where(F.col("chunk_id").isin(chunk_ids))


def update_flatfile(spark: SparkSession, out_dir: str, properties: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace all rows of some properties of a finished dataset, and read it back.

    ``properties`` holds their ``uprn``, and ``rows`` what the flat table now has
    for them. Only chunks with such properties are written again.
    """
    num_chunks = _readable(spark, out_dir)["num_chunks"]
    changed = properties.select(F.col("uprn").cast("bigint").alias("uprn")).where("uprn IS NOT NULL").distinct()
    chunk_ids = [r[0] for r in changed.select(chunk_of("uprn", num_chunks)).distinct().collect()]
    stored = read_chunks(spark, out_dir).where(F.col("chunk_id").isin(chunk_ids)).select(*FLATFILE_COLUMNS)
    kept = stored.join(changed, ["uprn"], "left_anti")
    rebuild_chunks(spark, kept.unionByName(rows.select(*FLATFILE_COLUMNS)), out_dir, num_chunks, chunk_ids)
    return read_flatfile(spark, out_dir)


def _stored(spark: SparkSession, out_dir: str, path: str, schema: T.StructType) -> DataFrame:
    """The rows below ``path`` that belong to the chunks in use."""
    chunks: dict[str, list[int]] = {}
    for chunk, build in _readable(spark, out_dir)["builds"].items():
        chunks.setdefault(build, []).append(int(chunk))
    used = reduce(lambda a, b: a | b, [(F.col("build") == b) & F.col("chunk_id").isin(c) for b, c in sorted(chunks.items())])
    return spark.read.schema(schema).parquet(path).where(used).drop("build")


def read_chunks(spark: SparkSession, out_dir: str) -> DataFrame:
    """All chunks of a finished flat table, with their ``chunk_id``."""
    out_dir = out_dir.rstrip("/")
    return _stored(spark, out_dir, out_dir, STORED_SCHEMA)


def read_variant_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Variants of every property of a finished flat table: (uprn, variant_count, chunk_id).

    They are written with each chunk, so reports need not read the table itself.
    """
    out_dir = out_dir.rstrip("/")
    return _stored(spark, out_dir, f"{out_dir}/{COUNTS}", COUNTS_SCHEMA)


def read_flatfile(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flat table of a finished dataset, as one table."""
    return read_chunks(spark, out_dir).select(*FLATFILE_COLUMNS)


def write_sorted_flatfile(flat: DataFrame, out_dir: str) -> None:
    """Write one unchunked dataset ordered by uprn, source and variant_label."""
    (
        flat.orderBy("uprn", "source", "variant_label")
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .parquet(out_dir)
    )


def input_snapshot(spark: SparkSession, paths: list[str]) -> str:
    """A key of the files under ``paths``: their names, sizes and modification times.

    Lists the files through Spark without reading their content, and folds
    the listing on the executors into one row (file count, total size, latest
    change and an order-free XOR of per-file hashes), so no listing reaches
    the driver whole.
    """
    row = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("latest"),
            F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mix"),
        )
        .first()
    )
    text = "|".join(str(row[c]) for c in ("files", "bytes", "latest", "mix"))
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _complete_builds(spark: SparkSession, base: str, num_chunks: int) -> list[str]:
    """Finished datasets of ``num_chunks`` chunks directly under ``base``."""
    found = _states(spark, f"{base}/*")
    return sorted(p for p, states in found.items() if _is_whole(states[-1]) and states[-1]["num_chunks"] == num_chunks)


def built_flatfile_dir(
    spark: SparkSession,
    input_paths: list[str],
    build: Callable[[], DataFrame],
    root: str,
    num_chunks: int = 1,
) -> str:
    """The folder of a finished flat table of these inputs, built now if none is.

    Datasets are grouped by ``input_snapshot`` and ``BUILD_VERSION``, so a change to
    any input file, or to what a build gives, leads to a new build. Each build writes its own folder, so concurrent
    callers never overwrite each other; readers take any finished one.
    """
    base = f"{root.rstrip('/')}/flatfile-{BUILD_VERSION}-{input_snapshot(spark, input_paths)}"
    found = _complete_builds(spark, base, num_chunks)
    if found:
        return found[0]
    out = f"{base}/{uuid.uuid4().hex[:12]}"
    write_flatfile(spark, build(), out, num_chunks)
    return out


def built_flatfile(
    spark: SparkSession,
    input_paths: list[str],
    build: Callable[[], DataFrame],
    root: str,
    num_chunks: int = 1,
) -> DataFrame:
    """The flat table of these inputs, written once under ``root`` and then reused."""
    return read_flatfile(spark, built_flatfile_dir(spark, input_paths, build, root, num_chunks))


def lookup_rows(spark: SparkSession, out_dir: str, uprn: int) -> DataFrame:
    """The flat table rows of one property, reading only its chunk.

    The chunk of a literal uprn folds to a constant, so the scan prunes every
    other chunk's folder; files are sorted by uprn, so row-group statistics
    skip most of the remaining chunk.
    """
    num_chunks = _readable(spark, out_dir)["num_chunks"]
    key = F.lit(uprn).cast("bigint")
    return (
        read_chunks(spark, out_dir)
        .where(F.col("chunk_id") == chunk_of(key, num_chunks))
        .where(F.col("uprn") == key)
        .select(*FLATFILE_COLUMNS)
    )
