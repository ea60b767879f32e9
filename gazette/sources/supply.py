"""The raw supply: landed CSV files with all record types mixed.

Files arrive either as a folder tree (read with Spark's ``binaryFile`` source)
or as a table of landed files ``(file_path, content)``. Both become the same
line table ``(file_path, line_number, line)``: lines end at ``\\n``, one byte
order mark is stripped from the start of any line, and quotes are not
interpreted, so a line is never split or joined.

Each line's first two characters give its record type. Known types are parsed
by position into their typed tables with ``from_csv``; a line that does not
fit its schema is caught by a corrupt-record column rather than a parse mode
that the optimizer could prune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazette.schemas import RECORD_TYPES, record_schema

CORRUPT = "_corrupt_record"

# CSV options of the supply: double-quoted fields with doubled inner quotes,
# spaces before an opening quote ignored, empty field is NULL, ISO dates.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}

# A time of day as text, HH:mm:ss.
_TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_BOM = "\ufeff"


class NoSupplyFilesError(FileNotFoundError):
    """Raised when a supply holds no .csv file."""


def _csv_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("file_path").endswith(".csv"))


def require_csv_files(files: DataFrame, where: str = "the supply") -> None:
    """Fail when no .csv file is present (reads file paths only)."""
    if _csv_files(files).select("file_path").limit(1).count() == 0:
        raise NoSupplyFilesError(f"no .csv file found in {where}")


def _path_part(root: str) -> str:
    """The path of a folder URI without its scheme and authority."""
    if "://" in root:
        rest = root.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if root.startswith("file:"):
        return root[len("file:"):]
    return root


def read_supply_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` file under ``folder``, recursively, as ``(file_path, content)``.

    ``file_path`` is relative to the folder. Files are read whole, so each
    must be under 2 GiB; the supply comes as many files of a few MB.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
    )
    relative = F.regexp_replace(
        F.col("path"), "^.*?\\Q" + _path_part(root).rstrip("/") + "\\E/", ""
    )
    return files.select(relative.alias("file_path"), "content")


def file_lines(files: DataFrame) -> DataFrame:
    """Split the content of each ``.csv`` file into numbered lines.

    UTF-8 text; ``\\n`` ends a line and is not kept; a final ``\\n`` does not
    start an empty line; one byte order mark at the start of a line is removed.
    """
    lines = _csv_files(files).select("file_path", F.posexplode(_content_lines()).alias("pos", "raw"))
    return lines.select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_number"),
        F.regexp_replace(F.col("raw"), "^" + _BOM, "").alias("line"),
    )


def _content_lines() -> Column:
    text = F.decode(F.col("content"), "UTF-8")
    parts = F.split(text, "\n", -1)
    return F.when(text == "", F.array().cast("array<string>")).when(
        text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def completeness_audit(files: DataFrame) -> DataFrame:
    """Each ``.csv`` file's number of lines against the one that its trailer states.

    A whole file ends with a trailer whose third field counts all lines. Files that
    end otherwise, or state no number, are ``NO_TRAILER``.
    """
    counted = _csv_files(files).select("file_path", _content_lines().alias("_lines")).select(
        "file_path",
        F.size("_lines").cast("bigint").alias("actual_lines"),
        F.regexp_replace(F.try_element_at("_lines", F.lit(-1)), "^" + _BOM, "").alias("line"),
    )
    stated = F.get(_fields(), F.lit(2))
    stated = F.when((record_prefix() == "99") & stated.rlike("^[0-9]+\\z"), stated.try_cast("bigint"))
    status = F.when(F.col("stated_lines").isNull(), "NO_TRAILER").when(F.col("stated_lines") == F.col("actual_lines"), "COMPLETE")
    return counted.withColumn("stated_lines", stated).select(
        "file_path", "stated_lines", "actual_lines", status.otherwise("MISMATCH").alias("status")
    )


def raw_lines(files: DataFrame, require: bool = True) -> DataFrame:
    """The lines of every ``.csv`` file; fails when there is none."""
    if require:
        require_csv_files(files)
    return file_lines(files)


def _type_map() -> Column:
    pairs = []
    for code, table in RECORD_TYPES.items():
        pairs.extend([F.lit(f"{code:02d}"), F.lit(table)])
    return F.create_map(*pairs)


def record_prefix(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.substring(line, 1, 2)


def route_records(lines: DataFrame) -> DataFrame:
    """Tag each line of a known type with its type and table; drop the rest."""
    prefix = record_prefix()
    table = _type_map()[prefix]
    return (
        lines.withColumn("table_name", table)
        .where(F.col("table_name").isNotNull())
        .select(
            "file_path",
            "line_number",
            prefix.cast("int").alias("record_type"),
            "table_name",
            "line",
        )
    )


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Lines of unknown type, counted by their two-character prefix."""
    prefix = record_prefix()
    return (
        lines.where(~prefix.isin(*[f"{c:02d}" for c in RECORD_TYPES]))
        .groupBy(prefix.alias("prefix"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def record_counts(spark: SparkSession, routed: DataFrame) -> DataFrame:
    """Lines per known record type, all twelve, zeros included."""
    counts = routed.groupBy("record_type").agg(F.count(F.lit(1)).alias("lines"))
    types = spark.createDataFrame(
        sorted(RECORD_TYPES.items()), "record_type INT, table_name STRING"
    )
    return types.join(counts, ["record_type"], "left").select(
        "record_type",
        "table_name",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def _parse_schema(table: str) -> T.StructType:
    schema = record_schema(table)
    return T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType(), True)])


def _misfit(table: str, parsed: Column) -> Column:
    """True when a parsed line does not fit its record schema."""
    bad = parsed[CORRUPT].isNotNull()
    if "time_stamp" in record_schema(table).fieldNames():
        stamp = parsed["time_stamp"]
        bad = bad | (stamp.isNotNull() & ~stamp.rlike(_TIME_OF_DAY))
    return bad


def _record() -> Column:
    """A line without the carriage return that may end it."""
    return F.regexp_replace("line", "\r\\z", "")


def parsed_lines(routed: DataFrame, table: str) -> DataFrame:
    """Lines of one record type with their parse and a misfit flag.

    Adds _parsed (struct) and _misfit to the line and its place.
    """
    code = {v: k for k, v in RECORD_TYPES.items()}[table]
    parsed = F.from_csv(_record(), _parse_schema(table).simpleString(), CSV_OPTIONS)
    rows = routed.where(F.col("record_type") == code).withColumn("_parsed", parsed)
    return rows.withColumn("_misfit", _misfit(table, F.col("_parsed")))


def parse_records(routed: DataFrame, table: str, fail_on_misfit: bool = True) -> DataFrame:
    """The typed rows of one record type, one per line, repeats kept.

    With ``fail_on_misfit`` the job fails when a line does not fit its
    schema, naming its file and line number; otherwise misfits are dropped.
    """
    rows = parsed_lines(routed, table)
    if fail_on_misfit:
        message = F.concat(
            F.lit(f"malformed {table} record at "),
            F.col("file_path"),
            F.lit(":"),
            F.col("line_number").cast("string"),
        )
        rows = rows.where(F.when(F.col("_misfit"), F.raise_error(message)).otherwise(F.lit(True)))
    else:
        rows = rows.where(~F.col("_misfit"))
    fields = record_schema(table).fieldNames()
    return rows.select(*[F.col("_parsed")[f].alias(f) for f in fields])


def malformed_records(routed: DataFrame) -> DataFrame:
    """Known-type lines that do not fit their record schema.

    One pass: each line is parsed only with its own type's schema.
    """
    misfit = F.lit(None).cast("boolean")
    for code, table in RECORD_TYPES.items():
        parsed = F.from_csv(_record(), _parse_schema(table).simpleString(), CSV_OPTIONS)
        misfit = F.when(F.col("record_type") == code, _misfit(table, parsed)).otherwise(misfit)
    place = [c for c in ("file_path", "line_number", "block", "row_id") if c in routed.columns]
    return routed.where(misfit).select(*place, "record_type", "line")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A table of landed files ``(file_path, content, ...)`` stored as Parquet."""
    return spark.read.parquet(path)


# A field after its comma: quoted with doubled inner quotes, or plain. Spaces before it do not count.
_FIELD = r',[\x09\x20]*+("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
#: Types that the values of a column may have, narrowest first, and where a field holds them.
INFERRED_TYPES = {"int": "whole", "bigint": "whole", "double": "number", "date": "day", "string": "text"}


def _fields() -> Column:
    """The fields of a line as text; an empty field is NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _record()), F.lit(_FIELD), 1)
    inner = lambda f: F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.nullif(F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1), inner(f)).otherwise(f), F.lit("")))


def parse_inferred(lines: DataFrame) -> DataFrame:
    """Parse lines of record types that have no declared schema, all types at once.

    Every column of a record type gets the narrowest type that all its values fit.
    One row per line: ``record_type`` (its first two characters, case kept) and
    ``fields``, one struct per column with the column's ``type`` and the value in the
    member for that type: ``whole``, ``number``, ``day`` or ``text``. A missing value
    leaves all of them NULL. Columns at the end without any value are left out.
    """
    rows = lines.select(record_prefix().alias("record_type"), _fields().alias("found"))
    narrow = [t for t in INFERRED_TYPES if t != "string"]
    columns = (
        rows.select("record_type", F.posexplode("found").alias("place", "value"))
        .groupBy("record_type", "place")
        .agg(F.count("value").alias("used"), *[F.count(F.col("value").try_cast(t)).alias(t) for t in narrow])
        .where("used > 0")
    )
    fitting = F.coalesce(*[F.when(F.col(t) == F.col("used"), t) for t in narrow], F.lit("string"))
    types = columns.groupBy("record_type").agg(
        F.map_from_entries(F.collect_list(F.struct("place", fitting))).alias("types"), F.max("place").alias("last")
    )

    def field(place: Column) -> Column:
        value, kind = F.get("found", place), F.coalesce(F.col("types")[place], F.lit("string"))
        held = {"whole": "bigint", "number": "double", "day": "date", "text": "string"}
        members = [
            F.when(kind.isin(*[t for t, m in INFERRED_TYPES.items() if m == member]), value.try_cast(t)).alias(member)
            for member, t in held.items()
        ]
        return F.struct(kind.alias("type"), *members)

    places = F.when(F.col("last").isNull(), F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), "last"))
    return rows.join(types, ["record_type"], "left").select("record_type", F.transform(places, field).alias("fields"))


def read_block_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every ``*.csv`` file under ``folder``, with their place in the scan.

    Uses Spark's splittable text source, so a file of any size is read by many
    tasks. ``block`` is where a line's part of the file starts, and ``row_id`` goes up
    by one from line to line within it; ``number_lines`` turns both into a line
    number. Lines end at ``\\n`` only; one byte order mark at the start of a line is
    removed.
    """
    root = _path_part(folder.rstrip("/")).rstrip("/")
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(folder)
        .select(
            F.regexp_replace(F.col("_metadata.file_path"), "^.*?\\Q" + root + "\\E/", "").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.regexp_replace("value", "^" + _BOM, "").alias("line"),
        )
    )


def number_lines(wanted: DataFrame, lines: DataFrame) -> DataFrame:
    """Give the ``wanted`` lines of ``lines`` their exact ``line_number`` in their file.

    Each block's lines are counted, and a running sum over the blocks of a file (one
    row per block) gives each block's first number. No line is moved but the wanted ones.
    """
    blocks = lines.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_id")
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first_id") + 1).alias("_shift")
    )
    numbered = wanted.join(offsets, ["file_path", "block"]).withColumn("line_number", F.col("row_id") + F.col("_shift"))
    rest = [c for c in wanted.columns if c not in ("file_path", "block", "row_id")]
    return numbered.select("file_path", "line_number", *rest)


def read_supply_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every ``*.csv`` file under ``folder``, all with their line numbers."""
    lines = read_block_lines(spark, folder)
    return number_lines(lines, lines)
