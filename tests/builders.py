"""Build small record tables from partial rows; unnamed columns are NULL."""

from datetime import date

from gazette.schemas import FLATFILE_INPUTS, record_schema


def d(text: str) -> date:
    return date.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = record_schema(name)
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{name} has no columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows: list[dict]) -> dict:
    """All six flat table inputs; tables not given are empty."""
    return {name: table(spark, name, rows.get(name, [])) for name in FLATFILE_INPUTS}
