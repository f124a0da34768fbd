"""End-to-end tests for the site's workflow: import its export files, refresh and query."""

import pytest

from lodgelens.cli import main
from lodgelens.jobs import JOBS
from lodgelens.sources.csv_files import HOTEL_EXPORT
from lodgelens.sources.tables import validate_schemas, read_table
from tests.awkward import make_edge_case_tables
from tests.support import collect_tuples, write_raw_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("data"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("site")


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs the CLI in the test SparkSession and returns its stdout."""
    monkeypatch.setattr("lodgelens.cli.build_session", lambda master: spark)

    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_schema_validation_reports_missing_and_mistyped_columns(
    spark, data_dir, tmp_path
):
    hotels = read_table(spark, data_dir, "hotels")
    invalid_df = hotels.drop("service").withColumn("comments_count", hotels["hotel_id"])
    invalid_df.write.parquet(str(tmp_path / "hotels.parquet"))
    with pytest.raises(
        ValueError, match="service should be string but is missing.*but is string"
    ):
        validate_schemas(spark, str(tmp_path), ["hotels"])


def test_narrower_input_types_are_accepted_and_read(spark, data_dir, tmp_path):
    reviews = read_table(spark, data_dir, "hotel_reviews")
    narrower_types = {"review_no": "int", "collected_at": "timestamp_ntz"}
    cast_df = reviews.withColumns(
        {name: reviews[name].cast(dtype) for name, dtype in narrower_types.items()}
    )
    cast_df.write.parquet(str(tmp_path / "hotel_reviews.parquet"))
    validate_schemas(spark, str(tmp_path), ["hotel_reviews"])
    assert (
        len(read_table(spark, str(tmp_path), "hotel_reviews").collect())
        == reviews.count()
    )


def test_import_numbers_rows_in_file_order(spark, command, tmp_path):
    source = tmp_path / "exports"
    target = tmp_path / "data"
    source.mkdir()
    empty_fields = "," * 11
    (source / "2.csv").write_text(f"{HOTEL_EXPORT.header}\nh1{empty_fields}many,z\n")
    (source / "1.csv").write_text(
        f"{HOTEL_EXPORT.header}\nh9{empty_fields}7,x\nh5{empty_fields},y\n"
    )
    (source / "3.csv").write_text("và\n", encoding="utf-8")

    assert "Files refused: 1" in command("import", "hotels", source, "--data", target)
    command("import", "stop_words", source / "3.csv", "--data", target)

    validate_schemas(spark, str(target), ["hotels", "stop_words"])
    hotels = read_table(spark, str(target), "hotels")
    assert collect_tuples(hotels, "listing_no", "hotel_id", "comments_count") == [
        (1, "h9", 7),
        (2, "h5", None),
        (3, "h1", None),
    ]


def test_import_with_custom_header_maps_columns_by_name(spark, command, tmp_path):
    header = "num,Body,Hotel ID"
    source = tmp_path / "reviews.csv"
    source.write_text(f"{header}\n7,text,h1\n")
    command("import", "hotel_reviews", source, "--header", header, "--data", tmp_path)
    reviews = read_table(spark, str(tmp_path), "hotel_reviews")
    assert collect_tuples(reviews, "review_no", "hotel_id", "score", "body") == [
        (1, "h1", None, "text")
    ]
