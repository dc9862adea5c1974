"""Types of columns over many CSV files, whose contents are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sellstar.sources.csv_io import infer_extract_schema
from sellstar.sources.csv_types import BITS, column_types, field_bit


@pytest.mark.parametrize(("text", "kind"), [
    ("0", "bigint"), ("-12", "bigint"), ("9223372036854775807", "bigint"), ("9223372036854775808", "double"), ("0.5", "double"), ("1.0E-4", "double"),
    ("007", "string"), ("00.5", "string"), ("1 ", "string"), ("+1", "string"), ("NaN", "string"), ("1,5", "string"), (" ", "string"),
    ("2018-01-31 10:00:00", "timestamp"), ("2018-01-31 10:00:00.25", "timestamp"), ("2018-02-31 10:00:00", "string"), ("2018-01-31", "string"),
])
def test_field_types(spark, text, kind):
    assert spark.createDataFrame([(text,)], "t string").select(field_bit(F.col("t"))).first()[0] == BITS[kind]


def test_files_that_disagree(spark, tmp_path):
    header = '"id","a.b","text","when","none"\n'
    files = {
        "1/a.csv": '1,2,"x\n5","2018-01-01 00:00:00",\n2,,,,\n',
        "1/b.csv": '3,2.5,7,"2018-01-01 00:00:00",""\n',
        "2/c.csv": '4,,"8 ""quoted""",soon,\n',
        "2/d.csv": '"05",1,,,\n',
        "2/e.csv": "",
    }
    for name, rows in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(header + rows)
    found = {tuple(r) for r in column_types(spark, str(tmp_path)).collect()}
    assert found == {("id", "string", 4, 3), ("a.b", "double", 3, 2), ("text", "string", 3, 1), ("when", "string", 3, 2), ("none", "string", 0, 0)}


def test_line_breaks_do_not_change_an_extracts_types(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text('review_id,review_score,message\na,5,"one\nand, two"\nb,4,\n')
    assert infer_extract_schema(spark, str(tmp_path)).simpleString() == "struct<review_id:string,review_score:int,message:string>"
