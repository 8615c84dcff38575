"""Text files must give the rows, in the order, that their writer put in."""

import csv
import random

import pytest

from flightops import schemas
from flightops.sources import import_tables, read_table
from flightops.sources.text import read_text

# Made up for the test: text that needs quotes, spans lines, or looks like something else.
VALUES = ["", "a", " b ", 'x,"y"', "one\ntwo", "\n\n", 'é"', "007", "1435.0", '"', "end\r\nnext", "NULL", "\\"]


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write(path, header, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as stream:
        csv.writer(stream, **options).writerows([header, *rows])


def test_fields_with_line_ends_survive_splits(spark, tmp_path, small_splits):
    dice = random.Random(5)
    rows = [[str(i), dice.choice(VALUES), dice.choice(VALUES)] for i in range(3000)]
    write(tmp_path / "t.csv", ["id", "A B", "c"], rows)
    read = read_text(spark, str(tmp_path / "t.csv"))
    assert spark.read.text(str(tmp_path / "t.csv")).rdd.getNumPartitions() > 4
    got = [tuple(r) for r in read.orderBy("src_row").select("id", "A B", "c").collect()]
    assert got == [tuple(v or None for v in row) for row in rows]


def test_files_may_order_their_columns_differently(spark, tmp_path):
    write(tmp_path / "1.csv", ["a", "b"], [["1", "2"], ["", "x,y"]])
    write(tmp_path / "2.csv", ["b", "c", "a"], [["3", "4", "5"]], lineterminator="\n")
    rows = read_text(spark, str(tmp_path)).orderBy("src_row").select("a", "b", "c").collect()
    assert [tuple(r) for r in rows] == [("1", "2", None), (None, "x,y", None), ("5", "3", "4")]


def test_an_open_quote_is_an_error(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a,b\n1,"2\n')
    with pytest.raises(ValueError, match="never closed"):
        read_text(spark, str(tmp_path / "t.csv"))


def test_import_writes_typed_tables_in_order(spark, tmp_path, small_splits):
    flights = [["1/5/2024 12:00:00 AM", "AA", f" n{i} ", f"{i}.0", 9007199254740993, 2, 5, "NaN", "1435.0", "", 0] for i in range(300)]
    write(tmp_path / "flight_records.csv", schemas.FLIGHT_RECORDS_REQUIRED, flights)
    write(tmp_path / "airport_lookup.csv", ["Description", "Code"], [["Zürich: \"A\", B", 7]])
    write(tmp_path / "airport_mapping.csv", ["AIRPORT_ID", "DESCRIPTION"], [])
    write(tmp_path / "aircraft_registry.txt", ["N-NUMBER", "MFR MDL CODE"], [["012  ", "007"]])
    with pytest.raises(FileNotFoundError, match="aircraft_types"):
        import_tables(spark, str(tmp_path), str(tmp_path / "out"))
    write(tmp_path / "aircraft_types.txt", ["CODE", "NO-SEATS"], [["007", "12"]])
    import_tables(spark, str(tmp_path), str(tmp_path / "typed"), file_rows=100)

    def table(name):
        return read_table(spark, f"{tmp_path}/typed/{name}.parquet", *schemas.TABLE_SCHEMAS[name], with_order=True)

    records = table("flight_records").orderBy("src_file", "src_row").collect()
    assert [r["TAIL_NUM"] for r in records] == [f" n{i} " for i in range(300)]
    assert [r["MKT_CARRIER_FL_NUM"] for r in records] == list(range(300))
    assert records[0]["ORIGIN_AIRPORT_ID"] == 9007199254740993 and records[0]["CRS_ARR_TIME"] == 1435.0
    assert records[0]["DEP_TIME"] is None and records[0]["WEATHER_DELAY"] is None
    assert table("airport_lookup").select("Code", "Description").first() == (7, 'Zürich: "A", B')
    assert table("aircraft_registry").first()["N_NUMBER"] == "012  " and table("airport_mapping").count() == 0
