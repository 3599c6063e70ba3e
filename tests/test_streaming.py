import datetime as dt
import os
import tempfile

from quarry.streaming.install_counts import (install_counts, quarantined_rows,
                                             raw_install_stream, start_install_counts)

SCHEMA = "upload_date string, uid string, app string, ingest_ts timestamp"


def _ts(day, hour):
    return dt.datetime.fromisoformat(f"{day} {hour:02d}:00:00")


def test_copies_late_rows_and_quarantine_across_batches(spark):
    # Made-up install rows landing in two batches.
    first = [("2016-03-01", "u1", "com.a", _ts("2016-03-01", 5)),
             ("2016-03-01", "u1", "com.a", _ts("2016-03-01", 5)),      # copy, same batch
             ("2016-03-01", "u2", "COM.A ", _ts("2016-03-01", 6)),
             ("2016/03/01", "u3", "com.a", _ts("2016-03-01", 7)),      # bad day
             ("2016-03-01", "u3", None, _ts("2016-03-01", 8))]         # null app
    second = [("2016-03-01", "u2", "COM.A ", _ts("2016-03-01", 6)),    # copy, later batch
              ("2016-03-01", "u1", "com.b", _ts("2016-03-08", 1)),     # 7 days late
              ("2016-03-02", "u1", "com.a", _ts("2016-03-08", 2)),
              ("2016-03-02", "u4", "   ", _ts("2016-03-08", 3))]       # blank app
    work = tempfile.mkdtemp(prefix="stream-test-")
    land, out, ckpt = (os.path.join(work, x) for x in ("land", "out", "ckpt"))
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{land}/b{i}")
        start_install_counts(raw_install_stream(spark, f"{land}/*"), out, ckpt).awaitTermination()
    got = {(str(r.install_day), r.app): (r.installs, r.users)
           for r in install_counts(spark, out).collect()}
    assert got == {("2016-03-01", "com.a"): (2, 2), ("2016-03-01", "com.b"): (1, 1),
                   ("2016-03-02", "com.a"): (1, 1)}
    reasons = sorted(r.reason for r in quarantined_rows(spark, out).collect())
    assert reasons == ["bad_upload_date", "blank_app", "null_app"]


def test_many_files_in_any_order_lose_no_row(spark):
    # Made-up install rows over three weeks, dealt over files without regard to time.
    rows = [("2016-03-%02d" % (1 + i % 3), f"u{i % 7}", f"com.{i % 2}",
             _ts("2016-03-%02d" % (1 + (i * 11) % 21), i % 24)) for i in range(120)]
    work = tempfile.mkdtemp(prefix="stream-test-")
    land, out, ckpt = (os.path.join(work, x) for x in ("land", "out", "ckpt"))
    for part in (0, 1):
        for k in range(part * 3, part * 3 + 3):
            spark.createDataFrame(rows[k::6] + rows[:5], SCHEMA).coalesce(1).write.parquet(
                f"{land}/b{5 - k}")
        start_install_counts(raw_install_stream(spark, f"{land}/*", 1), out, ckpt,
                             merge_after=2).awaitTermination()
    assert os.path.isdir(f"{out}/rows/merged=1")
    expected = {}
    for day, user, app, _ in set(rows):
        expected.setdefault((day, app), []).append(user)
    got = {(str(r.install_day), r.app): (r.installs, r.users)
           for r in install_counts(spark, out).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in expected.items()}


def test_days_and_merges_are_looked_up_without_reading_rows(spark, monkeypatch):
    # Made-up install rows; the second batch has no valid row, the later ones lead to merges.
    work = tempfile.mkdtemp(prefix="stream-test-")
    land, out, ckpt = (os.path.join(work, x) for x in ("land", "out", "ckpt"))
    queried = []
    frame = type(spark.range(1))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: queried.append(df.columns) or collect(df))
    for i, day in enumerate(("2016-03-01", "bad", "2016-03-01", "2016-03-01", "2016-03-02")):
        spark.createDataFrame([(day, f"u{i}", "com.a", _ts("2016-03-03", i)), (day, None, "com.a", None)],
                              SCHEMA).coalesce(1).write.parquet(f"{land}/b{i}")
        start_install_counts(raw_install_stream(spark, f"{land}/*"), out, ckpt,
                             merge_after=2).awaitTermination()
    assert queried == []
    assert sorted(os.listdir(f"{out}/rows/merged=1")) == ["batch_id=2"]
    got = {(str(r.install_day), r.installs, r.users) for r in install_counts(spark, out).collect()}
    assert got == {("2016-03-01", 4, 3), ("2016-03-02", 2, 1)}
