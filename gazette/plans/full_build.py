"""The whole build: a landed supply to a chunked flat table, restartable.

Each step skips work that a previous run finished (a split whose report
passed, chunks recorded in the flat table's marker) unless ``force`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazette.operators import flatfile as FF
from gazette.operators import subsets
from gazette.operators.links import RECORD_KEYS, current_records, release_delta
from gazette.operators.properties import PREFERRED_CLASS_SCHEME
from gazette.plans import build as B
from gazette.plans import split as SP
from gazette.plans.workspace import stage_table, staging
from gazette.sources.tables import read_record_tables, table_path


def build_from_supply(
    spark: SparkSession,
    files: DataFrame,
    tables_dir: str,
    flatfile_dir: str,
    num_chunks: int = 1,
    force: bool = False,
    chunks_per_job: int | None = None,
    preferred_scheme: str = PREFERRED_CLASS_SCHEME,
) -> DataFrame:
    """Split ``files`` into record tables, build and write the flat table, read it back."""
    SP.split_supply(spark, files, tables_dir, force=force)
    return build_from_tables(
        spark, tables_dir, flatfile_dir, num_chunks, force, chunks_per_job, preferred_scheme
    )


def build_from_supply_folder(
    spark: SparkSession,
    folder: str,
    tables_dir: str,
    flatfile_dir: str,
    num_chunks: int = 1,
    force: bool = False,
    chunks_per_job: int | None = None,
    preferred_scheme: str = PREFERRED_CLASS_SCHEME,
) -> DataFrame:
    """As ``build_from_supply`` for a folder of landed files of any size."""
    SP.split_supply_folder(spark, folder, tables_dir, force=force)
    return build_from_tables(
        spark, tables_dir, flatfile_dir, num_chunks, force, chunks_per_job, preferred_scheme
    )


def build_from_archives(
    spark: SparkSession,
    folder: str,
    tables_dir: str,
    flatfile_dir: str,
    num_chunks: int = 1,
    force: bool = False,
    chunks_per_job: int | None = None,
    preferred_scheme: str = PREFERRED_CLASS_SCHEME,
) -> DataFrame:
    """As ``build_from_supply`` for a folder of zip archives of any size."""
    SP.split_archives(spark, folder, tables_dir, force=force)
    return build_from_tables(
        spark, tables_dir, flatfile_dir, num_chunks, force, chunks_per_job, preferred_scheme
    )


def build_from_tables(
    spark: SparkSession,
    tables_dir: str,
    flatfile_dir: str,
    num_chunks: int = 1,
    force: bool = False,
    chunks_per_job: int | None = None,
    preferred_scheme: str = PREFERRED_CLASS_SCHEME,
) -> DataFrame:
    """Build and write the flat table of split record tables, skipping finished chunks."""
    if force or not B.is_complete(spark, flatfile_dir, num_chunks) or chunks_per_job:
        tables = read_record_tables(spark, tables_dir)
        flat = FF.address_flatfile(tables, preferred_scheme, keep=staging(spark))
        B.write_flatfile(spark, flat, flatfile_dir, num_chunks, force, chunks_per_job)
    return B.read_flatfile(spark, flatfile_dir)


def _write_current(full: dict[str, DataFrame], changes: dict[str, DataFrame], tables_dir: str) -> None:
    for name, table in full.items():
        SP.write_table(current_records(table, changes[name], RECORD_KEYS.get(name)), table_path(tables_dir, name))


def build_current(
    spark: SparkSession,
    full_dir: str,
    changes_dir: str | None,
    tables_dir: str,
    flatfile_dir: str,
    num_chunks: int = 1,
    preferred_scheme: str = PREFERRED_CLASS_SCHEME,
) -> DataFrame:
    """Apply change-only record tables to full ones, write the current tables, build the flat table.

    Both folders hold split record tables; without changes the newest
    versions within the full supply are used.
    """
    full = read_record_tables(spark, full_dir)
    changes = read_record_tables(spark, changes_dir) if changes_dir else {n: t.limit(0) for n, t in full.items()}
    _write_current(full, changes, tables_dir)
    return build_from_tables(spark, tables_dir, flatfile_dir, num_chunks, preferred_scheme=preferred_scheme)


def changed_variants(
    spark: SparkSession,
    full: dict[str, DataFrame],
    changes: dict[str, DataFrame],
    preferred_scheme: str = PREFERRED_CLASS_SCHEME,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What change-only record tables do to the flat table of the full ones.

    Returns the variants that differ (see ``release_delta``), the properties that a
    change may affect, and the new variants of these. Only these properties are
    built. ``plans.build.update_flatfile`` takes the last two to bring a stored flat
    table up to date.
    """
    affected = stage_table(spark, subsets.affected_properties(full, changes), "affected_properties")

    def build(later: dict[str, DataFrame]) -> DataFrame:
        tables = subsets.current_for_properties(full, later, affected)
        tables = {name: stage_table(spark, rows, name) for name, rows in tables.items()}
        flat = FF.address_flatfile(tables, preferred_scheme, keep=staging(spark))
        return stage_table(spark, flat.join(affected, ["uprn"], "left_semi").select(flat.columns), "affected_variants")

    new = build(changes)
    old = build({name: rows.limit(0) for name, rows in changes.items()})
    return release_delta(old, new), affected, new


def update_from_changes(
    spark: SparkSession,
    tables_dir: str,
    changes_dir: str,
    new_tables_dir: str,
    flatfile_dir: str,
    preferred_scheme: str = PREFERRED_CLASS_SCHEME,
) -> DataFrame:
    """Bring the stored flat table of ``tables_dir`` up to date, and read it back.

    ``changes_dir`` holds the split record tables of change-only supplies. Only
    properties that a change may affect are built, and only their chunks written.
    The current record tables go to ``new_tables_dir``, from which the next update starts.
    """
    full, changes = read_record_tables(spark, tables_dir), read_record_tables(spark, changes_dir)
    _, affected, rows = changed_variants(spark, full, changes, preferred_scheme)
    _write_current(full, changes, new_tables_dir)
    return B.update_flatfile(spark, flatfile_dir, affected, rows)
