import datetime as dt

from pyspark.sql import functions as F

from flightops.functions.durations import coerce_numeric, duration_text_to_hours, seconds_to_hours
from flightops.plans import jobs
from flightops.sources import  read_table
from flightops.sources.tables import load_tables
from flightops import schemas


def test_duration_text_and_seconds_agree(spark):
    df = spark.createDataFrame([("1 days 02:30:00", 95400), ("0 days 00:45:00", 2700), ("junk", None)],
                               "t string, s long")
    got = df.select(duration_text_to_hours(F.col("t")).alias("a"), seconds_to_hours(F.col("s")).alias("b")).collect()
    assert got[0]["a"] == 26.5 and got[0]["b"] == 26.5
    assert got[1]["a"] == 0.75 and got[2]["a"] is None


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("12.5",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(coerce_numeric(F.col("v"))).collect()] == [12.5, 0.0, 0.0]


def test_csv_records_with_decimal_clocks(spark, tmp_path):
    path = str(tmp_path / "records.csv")
    header = ",".join(f.name for f in schemas.FLIGHT_RECORDS.fields)
    row = "1/5/2024 12:00:00 AM,AA,N1,12,1,2,1435.0,1440.0,1600.0,1601.0,0.0,,0.0,,,,,"
    with open(path, "w") as fh:
        fh.write(header + "\n" + row + "\n")
    df = read_table(spark, path, schemas.FLIGHT_RECORDS, schemas.FLIGHT_RECORDS_REQUIRED, with_order=True)
    r = df.first()
    assert r["CRS_DEP_TIME"] == 1435.0 and r["MKT_CARRIER_FL_NUM"] == 12 and r["ORIGIN_AIRPORT_ID"] == 1
    with open(path, "w") as fh:
        fh.write("FL_DATE,TAIL_NUM\n1/5/2024 12:00:00 AM,N1\n")
    try:
        read_table(spark, path, schemas.FLIGHT_RECORDS, schemas.FLIGHT_RECORDS_REQUIRED)
    except ValueError as exc:
        assert "CRS_DEP_TIME" in str(exc)
    else:
        raise AssertionError("expected a failure on missing columns")


def test_plans_use_no_python_udfs(spark, tiny):
    for name in ["clean_flights", "predict_delay_impact", "asset_timeline", "build_weather", "asof_labels"]:
        plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_class_balance_lists_every_split(spark):
    from flightops.operators import features
    df = spark.createDataFrame([("e1", 1, "train"), ("e2", 0, "train")], "event_id string, is_cascade int, split string")
    got = {r["split"]: (r["rows"], r["cascade_pct"]) for r in features.class_balance(df).collect()}
    assert got == {"all": (2, 50.0), "train": (2, 50.0), "validation": (0, None), "test": (0, None)}


def test_loading_limits_generated_methods_to_what_the_jvm_compiles(spark, tiny):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    try:
        for own, kept in (("65535", "8000"), ("4000", "4000")):
            spark.conf.set(key, own)
            load_tables(spark, tiny)
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.set(key, before)
