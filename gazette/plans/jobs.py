"""Runnable jobs over a folder of record tables.

Every job takes ``(spark, folder)``: the folder holds one Parquet dataset per
record table (``blpu.parquet``, ``lpi.parquet`` ...), as the split writes
them. Jobs with shared intermediates or outputs of their own write them to the
cluster's shared folder first; no table is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.operators import addresses as A
from gazette.operators import flatfile as FF
from gazette.operators import links as L
from gazette.operators import matching as M
from gazette.operators import properties as P
from gazette.operators import reports as R
from gazette.operators import streets as S
from gazette.operators import subsets
from gazette.operators import successors as SC
from gazette.operators import variants as V
from gazette.plans import build as B
from gazette.plans import chunk_tables as CT
from gazette.plans import full_build as FB
from gazette.plans import split as SP
from gazette.plans.workspace import new_run_folder, shared_root, stage_table, staging
from gazette.schemas import FLATFILE_INPUTS, RECORD_TYPES
from gazette.sources import checksums as CS
from gazette.sources import supply as SU
from gazette.sources import tables as T

# The large site of the gazetteer, used as the default property to look up.
EXAMPLE_UPRN = 100000000042
# Seed of the reproducible property draws.
DEFAULT_SEED = "0"
# Chunk count used by the chunked jobs.
DEFAULT_CHUNKS = 4


def _tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return T.read_record_tables(spark, folder, names or FLATFILE_INPUTS)


def _keep(spark: SparkSession):
    """Stage shared intermediates once in the cluster's shared folder."""
    return staging(spark)


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return FF.address_flatfile(_tables(spark, folder), keep=_keep(spark))


def _built_flat_dir(spark: SparkSession, folder: str) -> str:
    """The folder of the flat table of these tables, as written by an earlier build.

    Reports read a written flat table, as they do after a build; it is rebuilt
    whenever any input file changes.
    """
    tables = _tables(spark, folder)
    return B.built_flatfile_dir(
        spark,
        [T.table_path(folder, name) for name in FLATFILE_INPUTS],
        lambda: FF.address_flatfile(tables, keep=_keep(spark)),
        shared_root(spark),
        DEFAULT_CHUNKS,
    )


def _built_flat(spark: SparkSession, folder: str) -> DataFrame:
    return B.read_flatfile(spark, _built_flat_dir(spark, folder))


def _built_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Variants per property, as written with each chunk of the flat table."""
    return B.read_variant_counts(spark, _built_flat_dir(spark, folder))


def _base(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, "lpi", "blpu", "street_descriptor")
    return A.address_base(t["lpi"], t["blpu"], t["street_descriptor"])


def _distinct(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_addresses(_base(spark, folder))


# Address rendering and resolution.


def address_components(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered inner part, outer part and both, per lpi_key."""
    return A.address_components(_tables(spark, folder, "lpi")["lpi"])


def eligible_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of status 1, 3, 6 or 8 on properties not flagged non-postal."""
    t = _tables(spark, folder, "lpi", "blpu")
    return A.eligible_addresses(t["lpi"], t["blpu"])


def best_street_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent descriptor per street and language."""
    return S.best_street_by_language(_tables(spark, folder, "street_descriptor")["street_descriptor"])


def best_street_any(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent descriptor per street in any language, English first."""
    return S.best_street_any(_tables(spark, folder, "street_descriptor")["street_descriptor"])


def street_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Street, locality and town chosen for each lpi_key."""
    t = _tables(spark, folder, "lpi", "street_descriptor")
    return S.street_fallback(t["lpi"], t["street_descriptor"])


def referenced_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptors of streets that addresses refer to, flagging referenced languages."""
    t = _tables(spark, folder, "street_descriptor", "lpi")
    return S.referenced_streets(t["street_descriptor"], t["lpi"])


def street_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (usrn, language) pairs that addresses refer to."""
    return S.street_keys(_tables(spark, folder, "lpi")["lpi"])


def address_base(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible address with its property's attributes and rendered text."""
    return _base(spark, folder)


def distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rendered addresses per property with status and dates."""
    return _distinct(spark, folder)


def best_current_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each property's best approved, alternative or provisional address."""
    return A.best_current_address(_distinct(spark, folder))


def floor_level(spark: SparkSession, folder: str) -> DataFrame:
    """The floor word read from each eligible address's level."""
    return A.floor_level(_base(spark, folder))


def hierarchy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each property as child, parent or standalone."""
    return P.hierarchy_levels(_tables(spark, folder, "blpu")["blpu"])


def parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every uprn named as a parent, with the number of rows naming it."""
    return P.parent_keys(_tables(spark, folder, "blpu")["blpu"])


def best_delivery_point(spark: SparkSession, folder: str) -> DataFrame:
    """One udprn per property: the most recent point with one."""
    return P.best_delivery_point(_tables(spark, folder, "delivery_point")["delivery_point"])


def best_classification(spark: SparkSession, folder: str) -> DataFrame:
    """One classification code per property, preferred scheme first."""
    return P.best_classification(_tables(spark, folder, "classification")["classification"])


# Variant generators.


def lpi_variants(spark: SparkSession, folder: str) -> DataFrame:
    """One variant per distinct eligible address, labelled by status."""
    return V.lpi_variants(_distinct(spark, folder))


def business_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trading and legal names per organisation row, trimmed, blanks dropped."""
    return V.business_names(_tables(spark, folder, "organisation")["organisation"])


def _business_inputs(spark: SparkSession, folder: str):
    t = _tables(spark, folder, "organisation", "lpi", "blpu", "street_descriptor")
    base = stage_table(
        spark, A.address_base(t["lpi"], t["blpu"], t["street_descriptor"]), "address_base"
    )
    return V.business_names(t["organisation"]), A.distinct_addresses(base)


def business_current_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Open business names before their property's best current address."""
    names, distinct = _business_inputs(spark, folder)
    return V.business_current_variants(names, A.best_current_address(distinct))


def business_historical_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Ended business names before the address that best fits their dates."""
    names, distinct = _business_inputs(spark, folder)
    return V.business_historical_variants(names, distinct, keep=_keep(spark))


def business_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Current and historical business variants."""
    names, distinct = _business_inputs(spark, folder)
    return V.business_variants(
        V.business_current_variants(names, A.best_current_address(distinct)),
        V.business_historical_variants(names, distinct, keep=_keep(spark)),
    )


def delivery_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery point rendered as one address line."""
    return V.delivery_address(_tables(spark, folder, "delivery_point")["delivery_point"])


def delivery_variants(spark: SparkSession, folder: str) -> DataFrame:
    """A DELIVERY variant per delivery point with a postcode and an address."""
    return V.delivery_variants(_tables(spark, folder, "delivery_point")["delivery_point"])


def level_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Floor-word variants of addresses with a usable level."""
    return V.level_variants(_base(spark, folder))


# The flat table and its steps.


def all_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The four generators' variants stacked in one typed schema."""
    return FF.all_variants(_tables(spark, folder), _keep(spark))


def normalize_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct variant text with its dedupe key."""
    return FF.normalize_address(FF.all_variants(_tables(spark, folder), _keep(spark)))


def dedupe_variants(spark: SparkSession, folder: str) -> DataFrame:
    """One variant per property and normalised text."""
    variants = FF.all_variants(_tables(spark, folder), _keep(spark))
    return FF.dedupe_variants(FF.normalized_variants(variants))


def elect_primary(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated variants with one primary ensured per property."""
    return FF.elect_primary(dedupe_variants(spark, folder))


def address_flatfile(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table, built afresh, written in chunks and read back."""
    out = new_run_folder(spark, "flatfile")
    B.write_flatfile(spark, _flat(spark, folder), out, DEFAULT_CHUNKS)
    return B.read_flatfile(spark, out)


def sorted_flatfile(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table written in order of uprn, source and variant_label, and read back."""
    out = new_run_folder(spark, "sorted_flatfile")
    B.write_sorted_flatfile(_built_flat(spark, folder), out)
    return FF.sorted_flatfile(spark.read.parquet(out))


# Reports over the flat table.


def flatfile_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Properties, variants, and mean, median, min and max variants per property."""
    return R.count_statistics(_built_counts(spark, folder))


def variant_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Extra variants per property as a percentage."""
    return R.count_uplift(_built_counts(spark, folder))


def uprn_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The variants of the example property; warns when it has none.

    Reads only the property's chunk of the written flat table.
    """
    rows = B.lookup_rows(spark, _built_flat_dir(spark, folder), EXAMPLE_UPRN)
    return R.uprn_variants(rows, EXAMPLE_UPRN, warn=True)


def random_uprn(spark: SparkSession, folder: str) -> DataFrame:
    """The variants of one property drawn uniformly with the default seed."""
    return R.random_uprn(_built_flat(spark, folder), DEFAULT_SEED)


def top_uprns(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 properties with the most variants."""
    return R.largest(_built_counts(spark, folder), 100)


def random_large_uprn(spark: SparkSession, folder: str) -> DataFrame:
    """The variants of one property drawn from the 100 largest."""
    return R.random_large_uprn(_built_flat(spark, folder), 100, None, DEFAULT_SEED)


def uprn_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Properties lost from (fails) or added to the flat table."""
    t = _tables(spark, folder)
    distinct = A.distinct_addresses(A.address_base(t["lpi"], t["blpu"], t["street_descriptor"]))
    return R.uprn_conservation(distinct, _built_flat(spark, folder))


def chunk_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk of every uprn for four chunks."""
    return R.chunk_assignment(_tables(spark, folder), DEFAULT_CHUNKS)


def chunk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Properties and rows in each of four chunks of the flat table."""
    return R.chunk_totals(spark, _built_counts(spark, folder), DEFAULT_CHUNKS)


def required_inputs_check(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and row count of the six input tables; fails naming any missing."""
    return T.required_inputs_check(spark, folder)


# The raw supply: landed files ``supply_files.parquet`` beside the tables.


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return SU.read_landed_files(spark, T.table_path(folder, "supply_files"))


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return SU.route_records(SU.raw_lines(_landed(spark, folder)))


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every landed .csv file."""
    return SU.raw_lines(_landed(spark, folder))


def route_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of known record types tagged with type and table."""
    return _routed(spark, folder)


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per known record type, all twelve."""
    return SU.record_counts(spark, _routed(spark, folder))


def dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of unknown type, counted by prefix."""
    return SU.dropped_lines(SU.raw_lines(_landed(spark, folder)))


def _parse(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return stage_table(spark, SU.parse_records(_routed(spark, folder), table), table)

    job.__name__ = f"parse_{table}"
    job.__doc__ = f"Every supply line of the {table} record type, typed, written as Parquet and read back."
    return job


parse_header = _parse("header")
parse_street = _parse("street")
parse_street_descriptor = _parse("street_descriptor")
parse_blpu = _parse("blpu")
parse_cross_reference = _parse("application_cross_reference")
parse_lpi = _parse("lpi")
parse_delivery_point = _parse("delivery_point")
parse_metadata = _parse("metadata")
parse_successor = _parse("successor")
parse_organisation = _parse("organisation")
parse_classification = _parse("classification")
parse_trailer = _parse("trailer")


def parse_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all record types without a declared schema, with typed fields, written as a table."""
    lines = SU.raw_lines(_landed(spark, folder))
    undeclared = lines.where(~SU.record_prefix().isin(*[f"{c:02d}" for c in RECORD_TYPES]))
    return stage_table(spark, SU.parse_inferred(undeclared), "undeclared_records")


def supply_checksum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files against the manifest's MD5 checksums."""
    manifest = spark.read.parquet(T.table_path(folder, "supply_manifest"))
    return CS.checksum_audit(CS.landed_hashes(_landed(spark, folder)), manifest)


def _split(spark: SparkSession, folder: str) -> tuple[str, dict]:
    out = new_run_folder(spark, "record_tables")
    return out, SP.split_supply(spark, _landed(spark, folder), out)


def supply_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the supply into twelve record tables in a fresh shared folder."""
    _, report = _split(spark, folder)
    return SP.report_table(spark, report)


def split_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Known lines against rows written by a fresh split."""
    _, report = _split(spark, folder)
    return SP.reconciliation_table(spark, report)


def supply_to_flatfile(spark: SparkSession, folder: str) -> DataFrame:
    """Split the supply, build the flat table in chunks and read it back."""
    return FB.build_from_supply(
        spark,
        _landed(spark, folder),
        new_run_folder(spark, "record_tables"),
        new_run_folder(spark, "flatfile"),
        DEFAULT_CHUNKS,
    )


def rebuild_flatfile_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flat table in chunks, then rebuild chunks 1 and 3 in place."""
    stored, out = new_run_folder(spark, "chunk_tables"), new_run_folder(spark, "flatfile")
    CT.write_chunk_tables(spark, _tables(spark, folder), stored, DEFAULT_CHUNKS)
    build = lambda chunks: FF.address_flatfile(CT.read_chunk_tables(spark, stored, chunks), keep=_keep(spark))
    B.write_flatfile(spark, build, out, DEFAULT_CHUNKS)
    return B.rebuild_chunks(spark, build, out, DEFAULT_CHUNKS, [1, 3])


def record_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose street or property is absent, per link between the record tables.

    The orphans are set aside: their whole rows are written to a folder
    ``orphan_rows-...`` of the shared folder, one table per link.
    """
    out, _ = _split(spark, folder)
    tables = T.read_record_tables(spark, out, tuple(RECORD_TYPES.values()))
    keys = stage_table(spark, L.link_keys(tables), "record_links")
    quarantine = new_run_folder(spark, "orphan_rows")
    for table, column, *_ in L.LINKS:
        SP.write_table(L.orphan_rows(tables, keys, table, column), T.table_path(quarantine, f"{table}_{column}"))
    links = spark.createDataFrame([link[:3] for link in L.LINKS], "table_name STRING, column_name STRING, target_table STRING")
    return L.link_audit(keys, links)


def lpi_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every address after all changes; live ones are written as a table."""
    files = SU.read_landed_files(spark, T.table_path(folder, "change_files"))
    changes = SU.route_records(SU.raw_lines(files, require=False))
    latest = L.latest_versions(
        SU.parse_records(_routed(spark, folder), "lpi"), SU.parse_records(changes, "lpi"), "lpi_key"
    )
    latest = stage_table(spark, latest, "lpi_versions")
    SP.write_table(
        latest.where(~F.col("deleted")).drop("deleted", "full_supply_rows"),
        T.table_path(new_run_folder(spark, "current_tables"), "lpi"),
    )
    return latest


def _split_changes(spark: SparkSession, folder: str) -> str:
    """Record tables of the change-only supplies, empty where nothing changed."""
    out = new_run_folder(spark, "change_tables")
    files = SU.read_landed_files(spark, T.table_path(folder, "change_files"))
    SP.split_lines(spark, SU.raw_lines(files, require=False), out)
    return out


def _current_flat(spark: SparkSession, full: str, changes: str | None) -> DataFrame:
    tables, flat = new_run_folder(spark, "current_tables"), new_run_folder(spark, "flatfile")
    return FB.build_current(spark, full, changes, tables, flat, DEFAULT_CHUNKS)


def change_supply_to_flatfile(spark: SparkSession, folder: str) -> DataFrame:
    """The flat table of the current records: the full supply with all later changes applied."""
    full, _ = _split(spark, folder)
    return _current_flat(spark, full, _split_changes(spark, folder))


def flatfile_release_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Address variants that the change-only supplies add, remove or change.

    Only properties that a change may affect are built, before and after.
    """
    full = _tables(spark, _split(spark, folder)[0])
    changes = _tables(spark, _split_changes(spark, folder))
    return FB.changed_variants(spark, full, changes)[0]


def flatfile_update(spark: SparkSession, folder: str) -> DataFrame:
    """The stored flat table of the full supply, brought up to date from the change-only supplies."""
    stored, current = new_run_folder(spark, "current_tables"), new_run_folder(spark, "current_tables")
    flat = new_run_folder(spark, "flatfile")
    FB.build_current(spark, _split(spark, folder)[0], None, stored, flat, DEFAULT_CHUNKS)
    return FB.update_from_changes(spark, stored, _split_changes(spark, folder), current, flat)


# What a build is used for.


def ambiguous_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address variants that several properties of one postcode share."""
    return R.ambiguous_addresses(_built_flat(spark, folder), _keep(spark))


def address_match(spark: SparkSession, folder: str) -> DataFrame:
    """The property of every postal address, found by text and postcode among all other variants."""
    known = _built_flat(spark, folder).where("source <> 'DELIVERY_POINT'")
    return M.match_addresses(delivery_variants(spark, folder), known, _keep(spark))


def file_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files against the number of lines that their own trailers state."""
    audits = [
        SU.completeness_audit(SU.read_landed_files(spark, T.table_path(folder, name))).select(F.lit(name).alias("table_name"), "*")
        for name in ("supply_files", "change_files")
    ]
    return audits[0].unionByName(audits[1])


def current_successors(spark: SparkSession, folder: str) -> DataFrame:
    """The properties that stand today in the place of every replaced one."""
    tables = T.read_record_tables(spark, _split(spark, folder)[0], ("successor", "blpu"))
    return SC.current_successors(tables["successor"], tables["blpu"], _keep(spark))


def external_reference_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers of outside datasets with their property and its official addresses."""
    tables_dir, flat_dir = new_run_folder(spark, "record_tables"), new_run_folder(spark, "flatfile")
    flat = FB.build_from_supply(spark, _landed(spark, folder), tables_dir, flat_dir, DEFAULT_CHUNKS)
    return R.external_references(T.read_table(spark, tables_dir, "application_cross_reference"), flat)


def regional_supply_extract(spark: SparkSession, folder: str, custodian: int | None = None) -> DataFrame:
    """Write the record tables of one local authority's properties, and count their rows.

    The authority defaults to the one with the most property rows.
    """
    names = [n for n in RECORD_TYPES.values() if n not in ("header", "metadata", "trailer")]
    tables = T.read_record_tables(spark, _split(spark, folder)[0], names)
    if custodian is None:
        sizes = tables["blpu"].where("local_custodian_code IS NOT NULL").groupBy("local_custodian_code").count()
        first = sizes.orderBy(F.desc("count"), "local_custodian_code").first()
        custodian = first[0] if first else None
    region = tables["blpu"].where(F.col("local_custodian_code") == F.lit(custodian)).select("uprn")
    out, counts = new_run_folder(spark, "regional_tables"), []
    for name, rows in subsets.for_properties(tables, region).items():
        SP.write_table(rows, T.table_path(out, name))
        counts.append((name, tables[name].count(), T.read_table(spark, out, name).count()))
    return spark.createDataFrame(counts, "table_name STRING, total_rows BIGINT, kept_rows BIGINT")
