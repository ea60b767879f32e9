"""Zip archives of the supply as a distributed source.

Archives are listed with the ``binaryFile`` source without reading their
content. A first pass reads each archive's directory (one small task per archive)
and packs its members into parts of similar size; the parts are then spread over
tasks, and each task opens an archive once per part and streams its lines. A large
archive is read in parallel, many small members are read together, and no archive
size limit applies.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.sources.files import open_uri, relative_to

PARTS_DDL = "archive STRING, archive_uri STRING, members ARRAY<STRING>, size BIGINT"
LINES_DDL = "archive STRING, member STRING, line_number BIGINT, line STRING"
BATCH_LINES = 20_000
#: Members are packed until a part has so many unzipped bytes; a larger member is a part of its own.
PART_BYTES = 64 << 20


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.zip`` under ``folder``: ``(archive, archive_uri)``; content unread."""
    root = folder.rstrip("/")
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
        .select("path")
    )

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame(
                {
                    "archive": [relative_to(p, root) for p in pdf["path"]],
                    "archive_uri": pdf["path"],
                }
            )

    return found.mapInPandas(name, "archive STRING, archive_uri STRING")


def archive_parts(spark: SparkSession, folder: str, member_suffix: str = ".csv", part_bytes: int = PART_BYTES) -> DataFrame:
    """The members to read of each archive, packed into parts by their listed size."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parts = []
            for archive, uri in zip(pdf["archive"], pdf["archive_uri"]):
                with open_uri(uri) as fh, zipfile.ZipFile(fh) as zf:
                    found = [m for m in zf.infolist() if not m.is_dir() and m.filename.endswith(member_suffix)]
                members, size = [], 0
                for m in sorted(found, key=lambda m: m.file_size):
                    if members and size + m.file_size > part_bytes:
                        parts.append((archive, uri, members, size))
                        members, size = [], 0
                    members.append(m.filename)
                    size += m.file_size
                if members:
                    parts.append((archive, uri, members, size))
            yield pd.DataFrame(parts, columns=["archive", "archive_uri", "members", "size"])

    return list_archives(spark, folder).mapInPandas(pack, PARTS_DDL)


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for archive, uri, members in zip(pdf["archive"], pdf["archive_uri"], pdf["members"]):
            with open_uri(uri) as fh, zipfile.ZipFile(fh) as zf:
                for member in members:
                    yield from _member_lines(zf, archive, member)


def _member_lines(zf: zipfile.ZipFile, archive: str, member: str) -> Iterator[pd.DataFrame]:
    with zf.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", newline="\n")
        numbers, lines = [], []
        for number, line in enumerate(text, start=1):
            numbers.append(number)
            lines.append(line[:-1] if line.endswith("\n") else line)
            if len(lines) >= BATCH_LINES:
                yield _batch(archive, member, numbers, lines)
                numbers, lines = [], []
        if lines:
            yield _batch(archive, member, numbers, lines)


def _batch(archive: str, member: str, numbers: list[int], lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "archive": archive,
            "member": member,
            "line_number": pd.Series(numbers, dtype="int64"),
            "line": lines,
        }
    )


def scan_archives(spark: SparkSession, folder: str, member_suffix: str = ".csv") -> DataFrame:
    """Every line of every ``.csv`` member of every zip archive under ``folder``.

    Lines end at ``\\n`` (not kept); a final ``\\n`` starts no empty line; a
    byte order mark stays in the line. Other members give no rows.
    """
    # Dealt out in turn. With a number, as adaptive execution would put a short list into one task.
    parts = archive_parts(spark, folder, member_suffix).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return parts.mapInPandas(_lines, LINES_DDL)


def archive_lines_as_files(lines: DataFrame) -> DataFrame:
    """Archive lines in the shape of supply lines: ``(file_path, line_number, line)``.

    ``file_path`` is ``archive/member``. One byte order mark is stripped from
    the start of each line, as for landed files.
    """
    return lines.select(
        F.concat_ws("/", "archive", "member").alias("file_path"),
        "line_number",
        F.regexp_replace("line", "^\ufeff", "").alias("line"),
    )
