"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelens.operators import cosine
from lodgelens.plans import sql
from lodgelens.schemas import RAW_TABLE_SCHEMAS, SCORE_COLUMNS
from lodgelens.sources.tables import get_table_path


def make_listing(
    listing_no: int,
    description: str | None = "phòng đẹp",
    scores: str | None = "8,5",
    **columns,
) -> dict:
    """Build a raw listing that passes both catalogues' filters by default; `columns` overrides fields."""
    return {
        "listing_no": listing_no,
        "hotel_id": f"h{listing_no}",
        "hotel_name": f"Hotel {listing_no}",
        "comments_count": 10,
        "hotel_description": description,
        **dict.fromkeys(SCORE_COLUMNS, scores),
        **columns,
    }


def review(review_no: int, hotel_id: str | None = "h1", **columns) -> dict:
    """Build a raw review that is complete by default; `columns` overrides fields."""
    return {
        "review_no": review_no,
        "hotel_id": hotel_id,
        "reviewer_name": "An",
        "score": "9,0",
        "review_date": "5 tháng 3 năm 2024",
        "body": "phòng sạch",
        **columns,
    }


def make_raw_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named raw table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def words(spark: SparkSession, *entries: str) -> DataFrame:
    """Create a DataFrame with a single `word` column."""
    return table(spark, "word string", [(entry,) for entry in entries])


def write_raw_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables as Parquet and return the directory path; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLE_SCHEMAS[name]))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def track_scored_pairs(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Accumulator:
    """Patch `cosine.sparse_products` and return an accumulator counting the vector pairs scored across tiles."""
    pair_count = spark.sparkContext.accumulator(0)
    original_sparse_products = cosine.sparse_products

    def counting_sparse_products(queries, listings):
        pair_count.add(queries.num_rows * listings.num_rows)
        return original_sparse_products(queries, listings)

    monkeypatch.setattr(cosine, "sparse_products", counting_sparse_products)
    return pair_count


class Definitions:
    """Runs the reference SQL queries in DuckDB against a data directory."""

    def __init__(self, data_dir: str) -> None:
        self._db = duckdb.connect()
        for name in RAW_TABLE_SCHEMAS:
            self._db.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )

    def __getitem__(self, name: str) -> list[dict]:
        """Return the rows of the named reference query or raw table."""
        for step, query in (
            {} if name in RAW_TABLE_SCHEMAS else sql.steps(name)
        ).items():
            self._db.execute(f"CREATE TABLE IF NOT EXISTS {step} AS\n{query}")
        result = self._db.execute(f"FROM {name}")
        columns = [column for column, *_ in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _values_match(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return _values_match(list(a.items()), list(b.items()))
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0,) if value is None else (1, value)
