"""Tests for CSV and word file I/O. The malformed text is synthetic test data."""

import random

from lodgelens.sources.csv_files import REVIEW_EXPORT, load_exports, read_csv, write_csv
from lodgelens.sources.deliveries import load_export_contents
from lodgelens.sources.word_files import read_word_file
from tests.laws import parse_export
from tests.support import assert_same_rows, collect_dicts, table, collect_tuples

FRAGMENTS = [*'",\\\n \t\xa0#aặ😊', '""', "\r\n", "\r", "nan", "null"]


def random_string(rng: random.Random, fragments: list[str]) -> str:
    return "".join(rng.choices(fragments, k=rng.randint(0, 4)))


def random_export(rng: random.Random) -> str:
    def random_field() -> str:
        text = random_string(rng, FRAGMENTS)
        should_quote = any(char in text for char in '",\n\r') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    field_counts = rng.choices([0, 1, 3, 10, 10, 10, 10, 11, 12], k=rng.randint(0, 12))
    lines = [
        REVIEW_EXPORT.header,
        *(",".join(random_field() for _ in range(n)) for n in field_counts),
    ]
    text = "".join(line + rng.choice(line_endings) for line in lines[:-1])
    return (
        rng.choice(["", "\N{BOM}"]) + text + lines[-1] + rng.choice(["", *line_endings])
    )


def test_export_parsing_matches_python_reference(spark):
    rng = random.Random(6)
    files = [(file_no, random_export(rng)) for file_no in range(300)]
    loaded = load_export_contents(
        table(spark, "file_no long, content string", files), REVIEW_EXPORT
    )
    expected = [
        {"file_no": file_no} | record
        for file_no, content in files
        for record in parse_export(content, REVIEW_EXPORT)
    ]
    assert_same_rows(collect_dicts(loaded.records.drop("position")), expected)
    assert loaded.refused.isEmpty()


def test_quoted_carriage_return_is_not_a_line_ending(spark, tmp_path):
    commas = "," * 9
    records = f'a{commas}"body\r"\nb{commas}"\r"\r\nh,"x\r",,\ni{commas}plain\r\n'
    (tmp_path / "reviews.csv").write_bytes(
        f"{REVIEW_EXPORT.header}\n{records}".encode()
    )
    loaded = load_exports(spark, str(tmp_path), REVIEW_EXPORT).records
    assert collect_tuples(
        loaded, "hotel_id", "reviewer_name", "body", "well_formed"
    ) == [
        ("a", None, "body\r", True),
        ("b", None, "\r", True),
        ("h", "x\r", None, False),
        ("i", None, "plain", True),
    ]


def test_validates_header_of_file_with_many_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    body = "h1,a,b,c,d,e,f,g,h,i\n" * 500
    (tmp_path / "good.csv").write_text(f"{REVIEW_EXPORT.header}\n{body}")
    (tmp_path / "late.csv").write_text(f"status\n{body}{REVIEW_EXPORT.header}\n")
    loaded = load_exports(spark, str(tmp_path), REVIEW_EXPORT)
    assert loaded.records.count() == 500
    assert collect_tuples(loaded.refused) == [
        (f"file:{tmp_path}/late.csv", "wrong_header")
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(7)
    fragments = [*FRAGMENTS, "\r", "\0", "\N{BOM}", "\x85"]
    rows = [
        (n, random_string(rng, fragments), random_string(rng, fragments))
        for n in range(5000)
    ]
    source_df = table(
        spark, "no long, middle string, last string", [*rows, (5000, None, None)]
    )
    write_csv(source_df, str(tmp_path / "csv"))
    expected = [
        (n, middle or None, last or None)
        for n, middle, last in collect_tuples(source_df)
    ]
    assert_same_rows(
        collect_tuples(read_csv(spark, str(tmp_path / "csv"), source_df.schema)),
        expected,
    )


def test_word_file_lines_are_read_verbatim(spark, tmp_path):
    (tmp_path / "words.txt").write_bytes('và\r\nvà\n\n Và\rrất_là\n"a,b"'.encode())
    assert collect_tuples(read_word_file(spark, str(tmp_path / "words.txt"))) == [
        (" Và", 1, False),
        ('"a,b"', 1, False),
        ("rất_là", 1, True),
        ("và", 2, False),
    ]
