"""Column helpers, array helpers and the smaller sources, on made-up rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.functions import arrays
from marquee.functions.text import last_number, parse_amount
from marquee.operators.relational import audit_timestamp, sample_rows, update_from
from marquee.sources.files import scan_csv_locale, trim_report_rows


def test_parse_amount(spark):
    # Made-up amount texts.
    vals = ["$1.5K", "2,5M", "1,234,567", "12", "abc", None, "-3K"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [1500.0, 2500000.0, 1234567.0, 12.0, None, None, -3000.0]


def test_last_number(spark):
    df = spark.createDataFrame([("12, 15 [3]",), ("7; 8 (note)",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(last_number("t")).collect()] == [15, 8, None, None]


def test_array_helpers(spark):
    df = spark.createDataFrame([([1.0, 3.0, 2.0, 5.0, 4.0],), ([],)], "a array<double>")
    rows = df.select(
        arrays.chunks(F.col("a"), 2).alias("c"), arrays.mean(F.col("a")).alias("m"), arrays.first_peak(F.col("a")).alias("p"),
        arrays.range_max(F.col("a"), 2, 2).alias("r"), arrays.add(F.col("a"), F.col("a")).alias("s"),
        arrays.mask(F.col("a"), F.transform("a", lambda x: x > 2)).alias("k"),
    ).collect()
    assert rows[0]["c"] == [[1.0, 3.0], [2.0, 5.0], [4.0]] and rows[1]["c"] == []
    assert rows[0]["m"] == pytest.approx(3.0) and rows[1]["m"] is None
    assert rows[0]["p"] == 2 and rows[1]["p"] is None
    assert rows[0]["r"] == 3.0 and rows[0]["s"] == [2.0, 6.0, 4.0, 10.0, 8.0] and rows[0]["k"] == [3.0, 5.0, 4.0]


def test_update_from_and_sample(spark):
    target = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "id int, v double")
    source = spark.createDataFrame([(1, 5.0), (3, 7.0)], "id int, w double")
    out = {r["id"]: r for r in update_from(target, source, ["id"], {"v": F.col("w") * 2, "flag": F.lit(True)}).collect()}
    assert (out[1]["v"], out[2]["v"], out[3]["v"]) == (10.0, 20.0, 14.0)
    assert (out[1]["flag"], out[2]["flag"]) == (True, None)
    big = spark.range(20000).withColumnRenamed("id", "k")
    a = sample_rows(big, "k", 0.1, seed=3)
    assert 1700 < a.count() < 2300 and a.collect() == sample_rows(big, "k", 0.1, seed=3).collect()


def test_audit_timestamp_injected_clock(spark):
    now = F.lit(dt.datetime(2024, 1, 1, 12)).cast("timestamp_ntz")
    row = audit_timestamp(spark.range(1), now=now, shift_hours=-5).first()
    assert row["loaded_at"] == dt.datetime(2024, 1, 1, 7)


def test_scan_csv_locale(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up Latin-1 extract with decimal commas and a code with a leading zero.
    with open(f"{folder}/extract.csv", "w", encoding="latin-1") as fh:
        fh.write("code;name;amount\n007;Bogotá;1.234,50\n010;Medellín;abc\n")
    rows = scan_csv_locale(spark, f"{folder}/extract.csv", ["amount"]).orderBy("code").collect()
    assert [(r["code"], r["name"], r["amount"]) for r in rows] == [("007", "Bogotá", 1234.5), ("010", "Medellín", None)]


def test_trim_report_rows(spark):
    # Made-up exported sheets: banner rows, a header row, the body, then totals after a blank key.
    rows = [
        ("a", 1, None, "Report"), ("a", 2, "H", "key"), ("a", 3, None, "x"), ("a", 4, None, "y"), ("a", 5, None, None), ("a", 6, None, "total"),
        ("b", 1, "H", "key"), ("b", 2, None, "z"),
    ]
    df = spark.createDataFrame(rows, "file string, row_no int, header string, key string")
    got = sorted((r["file"], r["key"]) for r in trim_report_rows(df, "file", "row_no", "header", "key").collect())
    assert got == [("a", "x"), ("a", "y"), ("b", "z")]


def test_every_segment_is_reached_and_accents_fold(spark):
    from pyspark.sql import functions as F

    from marquee.functions.text import strip_accents_upper
    from marquee.plans.customers import RFM_SEGMENTS, segment_of

    codes = spark.createDataFrame([(100 * r + 10 * f + m,) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)], "code int")
    got = {x.code: x.segment for x in codes.withColumn("segment", segment_of(F.col("code"))).collect()}
    assert set(got.values()) == {name for _, segments in RFM_SEGMENTS for _, name in segments} and len(set(got.values())) == 10
    assert (got[555], got[511], got[155], got[111]) == ("champion", "newcomer", "lost champion", "lost")
    assert spark.range(1).select(strip_accents_upper(F.lit("āĘő Ůñ"))).first()[0] == "AEO UN"
