"""Split a raw supply into the twelve typed record tables.

The lines are read once and written to the shared folder by record type. Each of
the twelve writes reads and parses only its own type's lines and keeps those that fit; the rows
written are counted from the Parquet footers, so checking the split costs no
extra pass over the data, and lines that did not fit show up as the
difference from the known-type line count. The report written last doubles as
the marker that the split is complete.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.plans.workspace import read_marker, stage_table, write_marker
from gazette.schemas import RECORD_TYPES
from gazette.sources import supply as S
from gazette.sources.archives import archive_lines_as_files, archive_parts, scan_archives
from gazette.sources.tables import read_table, table_path

# Record type under which lines of no known type are counted.
UNKNOWN = 0

REPORT = "_split_report"
QUARANTINE = "_malformed.parquet"

# Parquet codec of the record tables, and its zstd level.
COMPRESSION = "zstd"
ZSTD_LEVEL = 9

REPORT_DDL = "record_type INT, table_name STRING, lines BIGINT, rows_written BIGINT"


class MalformedRecordsError(ValueError):
    """Raised when known-type lines do not fit their record schema."""


class ReconciliationError(ValueError):
    """Raised when the rows written differ from the known-type lines read."""


def write_table(df: DataFrame, path: str, level: int = ZSTD_LEVEL) -> None:
    (
        df.write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("parquet.compression.codec.zstd.level", str(level))
        .parquet(path)
    )


def split_is_complete(spark: SparkSession, out_dir: str) -> bool:
    report = read_marker(spark, f"{out_dir}/{REPORT}")
    if not report or not report.get("passed"):
        return False
    for table in RECORD_TYPES.values():
        try:
            read_table(spark, out_dir, table)
        except Exception:
            return False
    return True


def split_report(spark: SparkSession, out_dir: str) -> dict | None:
    return read_marker(spark, f"{out_dir}/{REPORT}")


def split_supply(
    spark: SparkSession,
    files: DataFrame,
    out_dir: str,
    force: bool = False,
    level: int = ZSTD_LEVEL,
    parallel_writes: int = 4,
) -> dict:
    """Write one Parquet table per record type under ``out_dir``.

    ``files`` holds ``(file_path, content)``; only ``.csv`` files are read.
    Skips when a finished split is already there, unless ``force``. Fails
    when no .csv file exists, when a known-type line does not fit its schema
    (after writing those lines to a quarantine table), and when the rows
    written differ from the known-type lines read. Returns the report: per
    type lines and rows written, plus dropped unknown-type lines.
    """
    out_dir = out_dir.rstrip("/")
    if not force and split_is_complete(spark, out_dir):
        return split_report(spark, out_dir)
    return split_lines(spark, S.raw_lines(files), out_dir, level, parallel_writes)


def split_supply_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    force: bool = False,
    level: int = ZSTD_LEVEL,
    parallel_writes: int = 4,
) -> dict:
    """The split of every ``.csv`` file under ``folder``, read in splittable blocks.

    No file size limit applies: large files are read by many tasks.
    """
    out_dir = out_dir.rstrip("/")
    if not force and split_is_complete(spark, out_dir):
        return split_report(spark, out_dir)
    lines = S.read_block_lines(spark, folder)
    if lines.limit(1).count() == 0:
        raise S.NoSupplyFilesError(f"no .csv line found under {folder}")
    return split_lines(spark, lines, out_dir, level, parallel_writes)


def split_archives(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    force: bool = False,
    level: int = ZSTD_LEVEL,
    parallel_writes: int = 4,
) -> dict:
    """The split of every ``.csv`` member of the zip archives under ``folder``."""
    out_dir = out_dir.rstrip("/")
    if not force and split_is_complete(spark, out_dir):
        return split_report(spark, out_dir)
    if archive_parts(spark, folder).isEmpty():
        raise S.NoSupplyFilesError(f"no .csv file found in the archives under {folder}")
    lines = archive_lines_as_files(scan_archives(spark, folder))
    return split_lines(spark, lines, out_dir, level, parallel_writes)


def split_lines(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    level: int = ZSTD_LEVEL,
    parallel_writes: int = 4,
) -> dict:
    """Split supply lines ``(file_path, line_number, line)`` into record tables.

    In place of ``line_number``, lines may carry ``block`` and ``row_id``; then only
    lines that do not fit their schema are numbered.
    """
    out_dir = out_dir.rstrip("/")
    # Until the new split has passed, no run may take the tables for finished.
    write_marker(spark, f"{out_dir}/{REPORT}", {"passed": False})
    prefix = S.record_prefix()
    record_type = F.when(prefix.isin(*[f"{c:02d}" for c in RECORD_TYPES]), prefix.cast("int")).otherwise(UNKNOWN)
    routed = stage_table(
        spark,
        lines.withColumn("record_type", record_type),
        "supply_lines",
        by="record_type",
    )
    line_counts = {
        r["record_type"]: r["n"]
        for r in routed.groupBy("record_type").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    dropped = line_counts.get(UNKNOWN, 0)

    def write_type(code: int, table: str) -> dict:
        fields = S.record_schema(table).fieldNames()
        good = S.parsed_lines(routed, table).where(~F.col("_misfit")).select(
            *[F.col("_parsed")[f].alias(f) for f in fields]
        )
        path = table_path(out_dir, table)
        write_table(good, path, level)
        # Parquet footers hold the row counts: no pass over the data.
        return {
            "record_type": code,
            "table_name": table,
            "lines": line_counts.get(code, 0),
            "rows_written": spark.read.parquet(path).count(),
        }

    # The twelve writes are independent jobs; running them together lets
    # small tables fill the cluster beside large ones.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        per_type = list(pool.map(lambda item: write_type(*item), sorted(RECORD_TYPES.items())))
    misfits = sum(max(t["lines"] - t["rows_written"], 0) for t in per_type)
    if misfits:
        bad = S.malformed_records(routed)
        bad = bad if "line_number" in bad.columns else S.number_lines(bad, routed)
        write_table(bad, f"{out_dir}/{QUARANTINE}", level)
        sample = [
            f"{r['file_path']}:{r['line_number']} (type {r['record_type']})"
            for r in spark.read.parquet(f"{out_dir}/{QUARANTINE}").limit(5).collect()
        ]
        raise MalformedRecordsError(
            f"{misfits} supply lines do not fit their record schema, e.g. "
            f"{', '.join(sample)}; all are in {out_dir}/{QUARANTINE}"
        )

    known_lines = sum(t["lines"] for t in per_type)
    rows_written = sum(t["rows_written"] for t in per_type)
    report = {
        "tables": per_type,
        "known_lines": known_lines,
        "rows_written": rows_written,
        "dropped_lines": dropped,
        "passed": known_lines == rows_written,
    }
    write_marker(spark, f"{out_dir}/{REPORT}", report)
    if not report["passed"]:
        detail = ", ".join(
            f"{t['table_name']} {t['lines']}/{t['rows_written']}" for t in per_type
        )
        raise ReconciliationError(
            f"split wrote {rows_written} rows for {known_lines} known-type lines: {detail}"
        )
    return report


def report_table(spark: SparkSession, report: dict) -> DataFrame:
    """Per-type lines and rows written, as a DataFrame."""
    rows = [
        (t["record_type"], t["table_name"], t["lines"], t["rows_written"])
        for t in report["tables"]
    ]
    return spark.createDataFrame(rows, REPORT_DDL)


def reconciliation_table(spark: SparkSession, report: dict) -> DataFrame:
    """Known lines, rows written, dropped lines and whether the counts agree."""
    return spark.createDataFrame(
        [
            (
                report["known_lines"],
                report["rows_written"],
                report["dropped_lines"],
                report["passed"],
            )
        ],
        "known_lines BIGINT, rows_written BIGINT, dropped_lines BIGINT, passed BOOLEAN",
    )
