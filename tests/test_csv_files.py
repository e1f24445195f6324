"""Tests for reading and writing CSV files. All lines, including the corrupt ones, are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import col, lit

from tastemesh.functions.parsing import parse_id, parse_rating
from tastemesh.schema import PAIR_SCHEMA, REQUEST_SCHEMA
from tastemesh.sources import csv_files, sinks
from tastemesh.sources.lines import MalformedLineError, build_file_report
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_output_lines,
)

VALID_IDS = {
    "007": 7,
    "+7": 7,
    " \t-7\r": -7,
    "0" * 30 + "1": 1,
    str(-(2**63)): -(2**63),
}
INVALID_IDS = ["", "7.0", "7 7", "1e3", "7L", "-", "NULL", '"7"', "7\0", str(2**63)]
INVALID_IDS += [
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "7\N{NO-BREAK SPACE}",
    "7\N{LINE SEPARATOR}",
]
VALID_RATINGS = {
    "4": 4.0,
    "4.": 4.0,
    ".5": 0.5,
    "3.5e+00": 3.5,
    " -1E2\x0b": -100.0,
    "1e-999": 0.0,
}
INVALID_RATINGS = [
    "",
    ".",
    "NaN",
    "Infinity",
    "inf",
    "1e999",
    "4d",
    "0x1p2",
    "1e",
    "n/a",
    "3½",
    "1_0",
]


@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (parse_id, VALID_IDS, INVALID_IDS),
        (parse_rating, VALID_RATINGS, INVALID_RATINGS),
    ],
)
def test_field_parsers(spark, parse, accepted, rejected):
    expected = accepted | dict.fromkeys(rejected)
    fields_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert collect_by_key(fields_df.select("text", parse(col("text"))), 1) == expected


def test_headers_are_per_file_and_malformed_lines_are_quarantined(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b+c%.csv").write_bytes(
        b'1,2,3\n1,2,3\n1,2,3,x\n\n4,x,1\n5,6,1,"a\rb\n'
    )
    (tmp_path / "in/d.csv").write_bytes(b"\n1,2,3\n7,8,\r\n\n7,8,2\r")
    ratings_df = csv_files.read_ratings(spark, f"{tmp_path}/in", f"{tmp_path}/bad")

    assert_same_rows(
        collect_rows(ratings_df), [(1, 2, 3.0), (1, 2, 3.0), (5, 6, 1.0), (7, 8, 2.0)]
    )
    assert collect_by_key(spark.read.parquet(f"{tmp_path}/bad")) == {
        ("a b+c%.csv", 4): ("", "short"),
        ("a b+c%.csv", 5): ("4,x,1", "bad_id"),
        ("d.csv", 3): ("7,8,\r", "bad_rating"),
    }


def test_line_numbers_and_headers_are_correct_across_file_splits(spark, tmp_path):
    lines = ["0,0,9" if n % 50 == 1 else f"1,{n % 3},{n}" for n in range(1, 400)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"user,item,stars\n1,0,2\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 256)

    rows = collect_rows(
        csv_files.read_csv(session, str(tmp_path), csv_files.RATINGS_CSV)
    )
    assert len(rows) == 399 - 8 + 1
    assert all(rating == line_no for _, _, rating, _, line_no in rows)
    latest_df = csv_files.read_latest_ratings(session, str(tmp_path))
    assert collect_by_key(latest_df) == {(1, 0): 2, (1, 1): 397, (1, 2): 398}


def test_same_named_files_in_different_directories_are_distinguished(spark, tmp_path):
    for year, content in ((2022, "u,i,r\n5,5,5\n1,1,2\n"), (2023, "u,i,r\n1,1,3\n")):
        (tmp_path / str(year)).mkdir()
        (tmp_path / f"{year}/ratings.csv").write_text(content)
    path_glob = f"{tmp_path}/*/ratings.csv"
    assert collect_by_key(csv_files.read_latest_ratings(spark, path_glob)) == {
        (1, 1): 3,
        (5, 5): 5,
    }
    report_df = build_file_report(
        csv_files.scan_csv(spark, path_glob, csv_files.RATINGS_CSV)
    )
    expected = {"2022/ratings.csv": 3, "2023/ratings.csv": 2}
    assert collect_by_key(report_df.select("file_name", "n_lines"), 1) == expected


def test_headerless_file_keeps_first_line(spark, tmp_path):
    (tmp_path / "requests.csv").write_text("1,2\n+1,02,x\n3,4\n")
    requests_df = csv_files.read_requests(
        spark, f"{tmp_path}/requests.csv", header=False
    )
    assert collect_by_key(requests_df) == {(1, 2): 2, (3, 4): 1}


def test_strict_read_reports_first_malformed_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user,item,stars\n1,2,3\n")
    assert csv_files.read_ratings(spark, str(tmp_path), strict=True).count() == 1
    (tmp_path / "b.csv").write_text("user,item,stars\n1,2,3\n1,2,many\n1\n")
    with pytest.raises(MalformedLineError, match="b.csv, line 3: bad rating"):
        csv_files.read_ratings(spark, str(tmp_path), strict=True)


def test_results_are_sorted_numerically_and_overwrite_previous_output(
    strained, tmp_path
):
    rows = [(10, 1, 1 / 3), (2, 10, 1e-9), (2, 2, None), (-5, 2**40, -2.5)]
    predictions_df = strained.createDataFrame(
        rows, f"{REQUEST_SCHEMA}, prediction double"
    )
    path = f"{tmp_path}/predictions"
    sinks.write_predictions(predictions_df.withColumn("user_id", lit(99)), path)
    sinks.write_predictions(predictions_df, path)

    expected = [
        "-5, 1099511627776, -2.5",
        "2, 2, ",
        "2, 10, 1.0E-9",
        "10, 1, 0.3333333333333333",
    ]
    assert read_output_lines(path) == expected
    actual_df = csv_files.read_results(strained, path, csv_files.PREDICTIONS_CSV)
    assert set(collect_rows(actual_df)) == set(rows)


@pytest.mark.parametrize("target", ["", "/ratings.csv"])
def test_non_spark_files_are_never_overwritten(spark, tmp_path, target):
    (tmp_path / "ratings.csv").write_text("user,item,stars\n")
    with pytest.raises(FileExistsError):
        sinks.write_pair_list(
            spark.createDataFrame([(1, 2)], PAIR_SCHEMA), f"{tmp_path}{target}"
        )
    assert (tmp_path / "ratings.csv").is_file()


def test_request_and_pair_files_round_trip(strained, tmp_path):
    rows = [(n, n + 1) for n in range(-20, 20)]
    sinks.write_request_pairs(
        strained.createDataFrame(rows, REQUEST_SCHEMA), f"{tmp_path}/requests"
    )
    sinks.write_pair_list(
        strained.createDataFrame(rows, PAIR_SCHEMA), f"{tmp_path}/pairs"
    )

    requests_df = csv_files.read_requests(strained, f"{tmp_path}/requests", strict=True)
    assert collect_by_key(requests_df) == dict.fromkeys(rows, 1)
    assert (
        sorted(collect_rows(csv_files.read_truth_pairs(strained, f"{tmp_path}/pairs")))
        == rows
    )
