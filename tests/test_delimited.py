"""Tab-separated text: exact round trip, headers in every file, quarantine. Rows are made up."""

import gzip
import os
from datetime import datetime, timezone

from quarry.plans import installs
from quarry.sources.delimited import parse_delimited, read_lines, write_delimited
from quarry.sources.tables import SCHEMAS, read_table
from tests.conftest import odd_dir

ODD_TEXTS = [None, "", " ", "  both ", "\t", "a\tb", "line\nend", "\r\n", "\r", '"quoted"', "'", "\\",
             "\\\\", "\\t", "\\\\t", "\\\t\\", "\\N", "\\\\N", "N", "\\-", "a\\-b", "é東🙂 \u0085",
             "\x00\x01", "upload_date", "null", ",;|"]


def test_texts_survive(spark, tmp_out):
    stamps = [datetime(2016, 3, 1, 12, 30, 1, 123456, timezone.utc), datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)]
    rows = [(a, b, "x\\", stamps[i % 2]) for i, a in enumerate(ODD_TEXTS) for b in ODD_TEXTS]
    df = spark.createDataFrame(rows, SCHEMAS["install_log"])
    write_delimited(df.repartition(3), f"{tmp_out}/log", rows_per_file=100)
    back, bad = parse_delimited(read_lines(spark, f"{tmp_out}/log"), SCHEMAS["install_log"])
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert bad.count() == 0
    files = [f for f in os.listdir(f"{tmp_out}/log") if f.endswith(".gz")]
    assert len(files) >= 7
    for f in files:
        with gzip.open(f"{tmp_out}/log/{f}", "rt", encoding="utf-8", newline="\n") as lines:
            text = lines.read().split("\n")
            assert text[0] == "upload_date\tuid\tapp\tingest_ts" and text[0] not in text[1:]


def test_record_that_reads_like_the_header(spark, tmp_out):
    df = spark.createDataFrame([("a", "b"), ("x", None), ("a", "b")], "a string, b string")
    for _ in range(2):                     # a rerun replaces the files
        write_delimited(df, tmp_out)
    back, _ = parse_delimited(read_lines(spark, tmp_out), df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_numbers_days_and_other_time_zones(spark, tmp_out):
    df = spark.sql("""select * from values
        (1, 9223372036854775807L, 0.1D, true, date'2020-02-29', timestamp'2016-10-30 00:30:00Z'),
        (-1, null, double('NaN'), false, null, timestamp'2016-10-30 01:30:00Z'),
        (null, 0L, -1e-300D, null, date'0001-01-01', timestamp'1883-01-01 00:00:00Z') t(i, l, d, b, day, ts)""")
    expected = sorted(map(repr, df.selectExpr("*", "unix_micros(ts) as m").collect()))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")   # an hour that comes twice
        write_delimited(df, tmp_out)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        back, bad = parse_delimited(read_lines(spark, tmp_out), df.schema)
        assert bad.count() == 0
        assert sorted(map(repr, back.selectExpr("*", "unix_micros(ts) as m").collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_broken_records_are_quarantined(spark, tmp_out):
    header, good = "upload_date\tuid\tapp\tingest_ts", "2016-03-01\tu1\tApp \t2016-03-01T10:00:00Z"
    lines = {"a\tb": "too_few_fields", "": "too_few_fields", good + "\t": "too_many_fields",
             "d\tu\ta\tyesterday": "bad_ingest_ts", "d\tu\ta\t\\N": "bad_ingest_ts",
             "d\tu\t\\q\t2016-03-01T10:00:00Z": "bad_escape", "d\tu\ta\\\t2016-03-01T10:00:00Z": "bad_escape"}
    os.makedirs(f"{tmp_out}/in")
    with open(f"{tmp_out}/in/plain.txt", "w", encoding="utf-8") as f:
        f.write("\n".join([header, *lines, good, header, good]))
    rows = installs.install_log_text_import(spark, f"{tmp_out}/in", f"{tmp_out}/bad")
    assert [(r.uid, r.app, r.ingest_ts.isoformat()) for r in rows.collect()] == [
        ("u1", "App ", "2016-03-01T10:00:00")] * 2
    assert {r.value: r.reason for r in spark.read.parquet(f"{tmp_out}/bad").collect()} == lines


def test_log_survives_as_text(spark, tmp_out):
    log = read_table(spark, odd_dir(), "install_log")
    write_delimited(log, f"{tmp_out}/log")
    rows = installs.install_log_text_import(spark, f"{tmp_out}/log", f"{tmp_out}/bad")
    assert rows.exceptAll(log).count() == 0 and log.exceptAll(rows).count() == 0
