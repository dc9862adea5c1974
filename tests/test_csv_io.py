"""Large CSV extracts whose texts hold line breaks."""

from __future__ import annotations

import csv

import pytest

from sellstar.sources import csv_io
from sellstar.sources.raw import RAW_SCHEMAS

SCHEMA = RAW_SCHEMAS["raw_order_reviews"]
# Review texts made up for the test.
TEXTS = [None, 'one "quoted"\nline, two\n\n', "plain", '"\n"', "a\r\nb", "\n" * 30, 'ends with "']
ROWS = [(f"r{i:04}", f"o{i}", i % 5 + 1, TEXTS[i % 7], TEXTS[i % 5], "2018-01-01 00:00:00", None) for i in range(1500)]


@pytest.fixture
def small_parts(spark, monkeypatch):
    """Files count as large from 1 KB on, and are split every 4 KB."""
    monkeypatch.setattr(csv_io, "LARGE_FILE", 1024)
    conf = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "1024"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_one_large_file_with_line_breaks_is_read_by_many_tasks(spark, small_parts, tmp_path):
    csv_io.write_csv(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/reviews", single_file=True)
    sc = spark.sparkContext
    sc.setJobGroup("large-extract", "one large file")
    try:
        loaded = csv_io.read_extract(spark, f"{tmp_path}/reviews", "raw_order_reviews")
        assert sorted(map(tuple, loaded.collect())) == ROWS
        assert loaded.schema == SCHEMA
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("large-extract") for s in tracker.getJobInfo(j).stageIds]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) > 10


def test_large_files_give_the_rows_of_the_plain_reader(spark, small_parts, tmp_path):
    for month in (1, 2):
        folder = tmp_path / f"reviews/month={month}"
        folder.mkdir(parents=True)
        with open(folder / "x.csv", "w", newline="") as fh:
            writer = csv.writer(fh, lineterminator="\r\n")
            writer.writerow(SCHEMA.names)
            writer.writerows(ROWS[month - 1 :: 2])
    loaded = csv_io.read_extract(spark, f"{tmp_path}/reviews", "raw_order_reviews")
    plain = csv_io.csv_reader(spark, SCHEMA, multiline=True).csv(f"{tmp_path}/reviews")
    assert loaded.schema == plain.schema and loaded.count() == len(ROWS)
    assert sorted(map(str, loaded.collect())) == sorted(map(str, plain.collect()))


@pytest.mark.parametrize("body, message", [
    ('a,b,1,5" pipe,,,\nc,d,1,"two\nlines",,,\n' * 50, "Stray quote"),
    ("a,b,1,,,,\n".replace("\n", "\r") * 200, "carriage returns"),
])
def test_large_files_that_cannot_be_split_are_errors(spark, small_parts, tmp_path, body, message):
    header = ",".join(SCHEMA.names) + ("\r" if message == "carriage returns" else "\n")
    (tmp_path / "reviews.csv").write_text(header + body, newline="")
    with pytest.raises(Exception, match=message):
        csv_io.read_extract(spark, f"{tmp_path}/reviews.csv", "raw_order_reviews").collect()
