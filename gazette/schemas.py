"""Record, stage and output schemas of the gazetteer build.

The supply is headerless CSV with twelve record types mixed in each file. Each
type binds its fields by position to the columns below, in this order. Every
column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record type code -> table name, for the twelve known record types.
RECORD_TYPES: dict[int, str] = {
    10: "header",
    11: "street",
    15: "street_descriptor",
    21: "blpu",
    23: "application_cross_reference",
    24: "lpi",
    28: "delivery_point",
    29: "metadata",
    30: "successor",
    31: "organisation",
    32: "classification",
    99: "trailer",
}

# Column lists of each record table, in field order (Spark DDL).
RECORD_DDL: dict[str, str] = {
    "header": (
        "record_identifier INT, custodian_name STRING, local_custodian_code INT, "
        "process_date DATE, volume_number INT, entry_date DATE, time_stamp STRING, "
        "version STRING, file_type STRING"
    ),
    "street": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, usrn INT, "
        "record_type INT, swa_org_ref_naming INT, state STRING, state_date DATE, "
        "street_surface STRING, street_classification STRING, version INT, "
        "street_start_date DATE, street_end_date DATE, last_update_date DATE, "
        "record_entry_date DATE, street_start_x DOUBLE, street_start_y DOUBLE, "
        "street_start_lat DOUBLE, street_start_long DOUBLE, street_end_x DOUBLE, "
        "street_end_y DOUBLE, street_end_lat DOUBLE, street_end_long DOUBLE, "
        "street_tolerance INT"
    ),
    "street_descriptor": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, usrn INT, "
        "street_description STRING, locality STRING, town_name STRING, "
        "administrative_area STRING, language STRING, start_date DATE, end_date DATE, "
        "last_update_date DATE, entry_date DATE"
    ),
    "blpu": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, uprn BIGINT, "
        "logical_status INT, blpu_state STRING, blpu_state_date DATE, parent_uprn BIGINT, "
        "x_coordinate DOUBLE, y_coordinate DOUBLE, latitude DOUBLE, longitude DOUBLE, "
        "rpc SMALLINT, local_custodian_code INT, country STRING, start_date DATE, "
        "end_date DATE, last_update_date DATE, entry_date DATE, addressbase_postal STRING, "
        "postcode_locator STRING, multi_occ_count SMALLINT"
    ),
    "application_cross_reference": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, uprn BIGINT, "
        "xref_key STRING, cross_reference STRING, version STRING, source STRING, "
        "start_date DATE, end_date DATE, last_update_date DATE, entry_date DATE"
    ),
    "lpi": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, uprn BIGINT, "
        "lpi_key STRING, language STRING, logical_status INT, start_date DATE, "
        "end_date DATE, last_update_date DATE, entry_date DATE, sao_start_number INT, "
        "sao_start_suffix STRING, sao_end_number INT, sao_end_suffix STRING, "
        "sao_text STRING, pao_start_number INT, pao_start_suffix STRING, "
        "pao_end_number INT, pao_end_suffix STRING, pao_text STRING, usrn INT, "
        "usrn_match_indicator INT, area_name STRING, level STRING, official_flag STRING"
    ),
    "delivery_point": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, uprn BIGINT, "
        "udprn BIGINT, organisation_name STRING, department_name STRING, "
        "sub_building_name STRING, building_name STRING, building_number INT, "
        "dependent_thoroughfare STRING, thoroughfare STRING, "
        "double_dependent_locality STRING, dependent_locality STRING, post_town STRING, "
        "postcode STRING, postcode_type STRING, delivery_point_suffix STRING, "
        "welsh_dependent_thoroughfare STRING, welsh_thoroughfare STRING, "
        "welsh_double_dependent_locality STRING, welsh_dependent_locality STRING, "
        "welsh_post_town STRING, po_box_number STRING, process_date DATE, "
        "start_date DATE, end_date DATE, last_update_date DATE, entry_date DATE"
    ),
    "metadata": (
        "record_identifier INT, gaz_name STRING, gaz_scope STRING, ter_of_use STRING, "
        "linked_data STRING, gaz_owner STRING, ngaz_freq STRING, custodian_name STRING, "
        "custodian_uprn BIGINT, local_custodian_code INT, co_ord_system STRING, "
        "co_ord_unit STRING, meta_date DATE, class_scheme STRING, gaz_date DATE, "
        "language STRING, character_set STRING"
    ),
    "successor": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, uprn BIGINT, "
        "succ_key STRING, start_date DATE, end_date DATE, last_update_date DATE, "
        "entry_date DATE, successor BIGINT"
    ),
    "organisation": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, uprn BIGINT, "
        "org_key STRING, organisation STRING, legal_name STRING, start_date DATE, "
        "end_date DATE, last_update_date DATE, entry_date DATE"
    ),
    "classification": (
        "record_identifier INT, change_type STRING, pro_order BIGINT, uprn BIGINT, "
        "class_key STRING, classification_code STRING, class_scheme STRING, "
        "scheme_version DOUBLE, start_date DATE, end_date DATE, last_update_date DATE, "
        "entry_date DATE"
    ),
    "trailer": (
        "record_identifier INT, next_volume_number INT, record_count BIGINT, "
        "entry_date DATE, time_stamp STRING"
    ),
}

# The six record tables the flat table is built from.
FLATFILE_INPUTS: tuple[str, ...] = (
    "blpu",
    "lpi",
    "street_descriptor",
    "delivery_point",
    "organisation",
    "classification",
)

# Row shared by the four variant generators.
VARIANT_DDL = (
    "uprn BIGINT, postcode STRING, raw_address STRING, source STRING, "
    "logical_status INT, official_flag STRING, blpu_state STRING, "
    "postal_address_code STRING, parent_uprn BIGINT, hierarchy_level STRING, "
    "variant_label STRING, is_primary BOOLEAN"
)

# The flat table, in output order.
FLATFILE_DDL = (
    "uprn BIGINT, postcode STRING, address_concat STRING, classification_code STRING, "
    "logical_status INT, blpu_state STRING, postal_address_code STRING, udprn BIGINT, "
    "parent_uprn BIGINT, hierarchy_level STRING, source STRING, variant_label STRING, "
    "is_primary BOOLEAN"
)


# Spark types of the type names used in the column lists above.
_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "SMALLINT": T.ShortType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def _columns(ddl: str) -> list[tuple[str, str]]:
    pairs = []
    for part in ddl.split(","):
        name, type_name = part.split()
        pairs.append((name, type_name))
    return pairs


def struct_of(ddl: str) -> T.StructType:
    """Build the StructType of a flat column list such as ``"a INT, b STRING"``."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in _columns(ddl)])


def record_schema(table: str) -> T.StructType:
    """The typed schema of one record table."""
    return struct_of(RECORD_DDL[table])


def column_names(ddl: str) -> list[str]:
    return [n for n, _ in _columns(ddl)]


VARIANT_SCHEMA: T.StructType = struct_of(VARIANT_DDL)
FLATFILE_SCHEMA: T.StructType = struct_of(FLATFILE_DDL)
VARIANT_COLUMNS: list[str] = column_names(VARIANT_DDL)
FLATFILE_COLUMNS: list[str] = column_names(FLATFILE_DDL)
