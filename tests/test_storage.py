"""Day-partitioned tables, the CSV archive and the staged window run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tripwise.operators import cleaning, enrich, window
from tripwise.plans import stages
from tripwise.schema import ENRICHED_COLUMNS, TRIP_COLUMNS
from tripwise.sources import archive, partitioned, snapshots
from tripwise.sources.tables import read_archive_lines, read_trips


def fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_replaces_the_table(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "refresh"), "t")
    trips = read_trips(spark, sf001)
    first = partitioned.refresh_day_partitioned(trips, loc, "2014-02-22", "2014-03-14")
    assert first.count() == window.extract_date_range(trips, "2014-02-22", "2014-03-14").count()
    second = partitioned.refresh_day_partitioned(trips, loc, "2014-03-01", "2014-03-07")
    assert same_rows(second, window.extract_date_range(trips, "2014-03-01", "2014-03-07"))
    days = {r.pickup_date for r in snapshots.read_current(spark, loc).select("pickup_date").distinct().collect()}
    assert days == {dt.date(2014, 3, d) for d in range(1, 8)}
    empty = partitioned.refresh_day_partitioned(trips, loc, "2014-03-07", "2014-03-01")
    assert empty.count() == 0 and empty.columns == TRIP_COLUMNS


def test_bad_dates_fail_before_any_write(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "baddate"), "t")
    with pytest.raises(ValueError):
        partitioned.refresh_day_partitioned(read_trips(spark, sf001), loc, "2014-13-01", "2014-03-07")
    assert not snapshots.table_exists(spark, loc)


def test_bounded_reads_prune_partitions(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "range"), "t")
    trips = read_trips(spark, sf001)
    partitioned.refresh_day_partitioned(trips, loc, "2014-02-22", "2014-03-14")
    with pytest.raises(ValueError):
        partitioned.read_partition_range(spark, loc, None, "2014-03-07")
    got = partitioned.read_partition_range(spark, loc, "2014-03-01", "2014-03-07")
    assert same_rows(got, window.extract_date_range(trips, "2014-03-01", "2014-03-07"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert partitioned.read_partition_range(spark, loc, "2014-03-07", "2014-03-01").count() == 0
    assert partitioned.read_partition_range(spark, loc, "2015-01-01", "2015-01-31").count() == 0


def test_rewrite_is_atomic(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "rewrite"), "t")
    trips = read_trips(spark, sf001)
    raw = partitioned.refresh_day_partitioned(trips, loc)
    before = raw.count()
    # a failing rewrite (a row that cannot be converted) leaves the old rows
    broken = raw.withColumn("vendor_id", F.when(F.col("rate_code") == 99, F.raise_error(F.lit("boom"))).otherwise(F.col("vendor_id")))
    with pytest.raises(Exception):
        partitioned.write_day_partitioned(broken, loc)
    assert partitioned.read_table_rows(spark, loc).count() == before
    got = partitioned.rewrite_table_rows(spark, loc)
    want = cleaning.apply_rules(window.extract_date_range(trips), cleaning.default_rules())
    assert same_rows(got, want) and got.columns == TRIP_COLUMNS


def test_replace_schema_widens_in_place(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "wide"), "t")
    partitioned.write_day_partitioned(cleaning.clean_trips(read_trips(spark, sf001)), loc)
    n = partitioned.read_table_rows(spark, loc).count()
    wide = partitioned.replace_table_schema(spark, loc)
    assert wide.columns == ENRICHED_COLUMNS and wide.count() == n > 0


def test_csv_archive_round_trip_and_empty_days(spark, sf001, scratch):
    root = os.path.join(fresh(scratch, "archive"), "a")
    trips = read_trips(spark, sf001)
    archive.export_daily_csv(trips, root, "2014-03-01", "2014-03-07")
    back = archive.read_daily_csv(spark, root)
    want = window.extract_date_range(trips).withColumn("archive_date", F.to_date("pickup_datetime"))
    assert same_rows(back.select("archive_date", *TRIP_COLUMNS), want.select("archive_date", *TRIP_COLUMNS))
    # a later window with a day of no trips: header-only file, earlier days kept
    archive.export_daily_csv(trips, root, "2014-03-14", "2014-03-16")
    folders = archive.archive_day_folders(spark, root)
    assert set(folders) >= {f"2014-03-{d:02d}" for d in (1, 7, 14, 15, 16)}
    empty_day = [f for k, f in folders.items() if k == "2014-03-16"][0].replace("file:", "")
    files = [f for f in os.listdir(empty_day) if f.endswith(".csv")]
    assert files and open(os.path.join(empty_day, files[0])).read().strip() == archive.HEADER
    assert archive.read_daily_csv(spark, root).filter("archive_date = '2014-03-01'").count() > 0


def test_archive_lines_are_each_accounted_for_once(spark, sf001):
    lines = read_archive_lines(spark, sf001)
    c = archive.classify_archive_lines(lines)
    counts = {r.kind: r["count"] for r in c.groupBy("kind").count().collect()}
    assert sum(counts.values()) == lines.count()
    m = archive.archive_manifest(lines).collect()
    assert all(r.total_lines == r.data_lines + r.bad_lines + r.skipped_lines for r in m)
    assert sum(r.data_lines for r in m) == archive.read_daily_csv_archive(lines).count() == counts["data"]
    assert sum(r.bad_lines for r in m) == archive.quarantine_archive_lines(lines).count()
    reasons = {r.reason for r in archive.quarantine_archive_lines(lines).collect()}
    assert reasons <= {"field_count", "bad_value"}


def test_archive_parse_matches_a_plain_csv_reader(spark, sf001):
    """Valid lines, parsed by Python's csv module, give the same typed rows."""
    import csv
    from decimal import Decimal, InvalidOperation

    con = duck(sf001)
    lines = con.execute("SELECT path, line_no, line FROM archive_lines").fetchall()
    header = archive.HEADER
    kinds = {}
    for path, no, line in lines:
        t = line[:-1] if line.endswith("\r") else line
        if no == 1 and t.startswith("\ufeff"):
            t = t[1:]
        if t == header or t == "":
            kinds[(path, no)] = "skipped"
            continue
        fields = next(csv.reader([t]))
        ok = len(fields) == 23
        if ok:
            for (name, dtype), v in zip([(n, t_.simpleString()) for n, t_ in archive.TRIP_FIELDS], fields):
                if v == "" or dtype == "string":
                    continue
                try:
                    if dtype == "timestamp_ntz":
                        ok &= len(v) == 19 and dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") is not None
                    elif dtype == "bigint":
                        ok &= v.lstrip("+-").isdigit()
                    elif dtype.startswith("decimal"):
                        d = Decimal(v)
                        ok &= d.is_finite() and (-d.as_tuple().exponent <= 2) and "e" not in v.lower()
                    else:
                        float(v)
                except (ValueError, InvalidOperation):
                    ok = False
        kinds[(path, no)] = "data" if ok else "bad"
    got = {(r.path, r.line_no): r.kind for r in archive.classify_archive_lines(read_archive_lines(spark, sf001)).collect()}
    diff = [k for k in kinds if kinds[k] != got[k]]
    assert not diff, [(k, kinds[k], got[k]) for k in diff[:5]]


def test_restore_replaces_window_days_only(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "restore"), "t")
    q = os.path.join(fresh(scratch, "restoreq"), "q")
    trips = read_trips(spark, sf001)
    partitioned.refresh_day_partitioned(trips, loc, "2014-02-22", "2014-03-14")
    outside = partitioned.read_table_rows(spark, loc).filter(~window.in_window("2014-03-01", "2014-03-07"))
    lines = read_archive_lines(spark, sf001)
    got = archive.restore_from_archive(lines, loc, q, "2014-03-01", "2014-03-07")
    restored = archive.read_daily_csv_archive(lines).filter(F.col("archive_date").between("2014-03-01", "2014-03-07"))
    assert same_rows(got, outside.unionByName(restored.select(*TRIP_COLUMNS)))
    again = archive.restore_from_archive(lines, loc, q, "2014-03-01", "2014-03-07")
    assert same_rows(again, got)


def test_restore_is_repeatable_for_lines_of_no_or_another_day(spark, sf0001, scratch):
    loc, q = (os.path.join(fresh(scratch, "odd-restore"), n) for n in "tq")
    partitioned.refresh_day_partitioned(read_trips(spark, sf0001), loc, "2014-02-22", "2014-03-14")
    days = os.path.join(snapshots.current_snapshot(spark, loc).replace("file:", ""), "pickup_date=2014-03-10")
    untouched = os.listdir(days)
    outside = partitioned.read_table_rows(spark, loc).filter(~window.in_window("2014-03-01", "2014-03-07")).count()
    # Made-up lines: no pickup time, one outside the window, and one of the day itself.
    rest = "," * 21
    lines = spark.createDataFrame(
        [("2014/03/02/a.csv", i, f"{v},{t}{rest}") for i, (v, t) in enumerate(
            [("a", ""), ("b", "2014-03-12 01:00:00"), ("c", "2014-03-02 01:00:00")], 2)],
        "path string, line_no long, line string",
    )
    for start, end in [("2014-03-01", "2014-03-07")] * 3 + [("2014-03-02", "2014-03-05"), ("2014-02-28", "2014-03-07")]:
        got = archive.restore_from_archive(lines, loc, q, start, end)
        assert got.filter("vendor_id in ('a', 'b', 'c')").count() == 3
    assert got.count() == outside + 3 - read_trips(spark, sf0001).filter("to_date(pickup_datetime) = '2014-02-28'").count()
    assert os.listdir(days) == untouched
    newest = snapshots.current_snapshot(spark, loc).replace("file:", "")
    assert [d for d in os.listdir(newest) if d.startswith("pickup_date=")] == ["pickup_date=2014-03-02"]


def test_own_archive_restores_the_raw_table(spark, sf0001, scratch):
    root = fresh(scratch, "own-archive")
    raw = stages.load_stage(read_trips(spark, sf0001), root)
    back = archive.restore_from_export(spark, os.path.join(root, "archive"), os.path.join(root, "restored"))
    assert same_rows(back, raw)
    lines = archive.read_archive_files(spark, os.path.join(root, "archive"))
    assert same_rows(archive.read_daily_csv_archive(lines).select(*TRIP_COLUMNS), raw)


def test_archive_files_in_plain_day_folders(spark, scratch):
    root = fresh(scratch, "plain")
    os.makedirs(os.path.join(root, "2014/03/02"))
    with open(os.path.join(root, "2014/03/02/tlc.csv"), "w") as f:
        f.write(archive.HEADER + "\n1" + "," * 22 + "\n2" + "," * 22 + "\n")
    rows = archive.read_daily_csv_archive(archive.read_archive_files(spark, root)).select("path", "line_no", "vendor_id")
    assert sorted(map(tuple, rows.collect())) == [("2014/03/02/tlc.csv", 2, "1"), ("2014/03/02/tlc.csv", 3, "2")]


def test_text_round_trips_through_csv(spark, sf0001, scratch):
    texts = ["", None, '"', '""', "a,b", "a\\", "line\nbreak", " pad ", "é\r\nx", "\\N"]
    one = read_trips(spark, sf0001).filter("pickup_datetime between '2014-03-02' and '2014-03-03'").limit(1)
    rows = one.drop("vendor_id").crossJoin(spark.createDataFrame([(t,) for t in texts], "vendor_id string")).select(*TRIP_COLUMNS)
    root = os.path.join(fresh(scratch, "text"), "a")
    archive.export_daily_csv(rows, root)
    assert same_rows(archive.read_daily_csv(spark, root).select(*TRIP_COLUMNS), rows)
    archive.export_csv(rows, root + "-whole")
    assert same_rows(snapshots.read_current(spark, root + "-whole", fmt="csv", options=archive.CSV_READ_OPTIONS), rows)


def test_files_follow_the_size_of_a_day(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "files"), "t")
    partitioned.refresh_day_partitioned(read_trips(spark, sf001).repartition(40), loc, "2014-02-22", "2014-03-14")
    files = partitioned.read_table_rows(spark, loc).inputFiles()
    assert len(files) <= 2 * 21


def test_bounded_reads_of_enriched_and_report_tables(spark, sf0001, scratch):
    root = fresh(scratch, "bounded")
    trips = read_trips(spark, sf0001)
    report = stages.trip_window_run(trips, root)
    day = ("2014-03-03", "2014-03-04")
    enriched = partitioned.read_partition_range(spark, os.path.join(root, "enriched"), *day)
    assert enriched.columns == ENRICHED_COLUMNS
    assert same_rows(enriched, enrich.add_enrichment(cleaning.clean_trips(trips, *day)).select(*ENRICHED_COLUMNS))
    some = partitioned.read_partition_range(spark, os.path.join(root, "report"), *day)
    assert same_rows(some.select(*report.columns), report.filter(F.col("report_date").between(*day)))
    with pytest.raises(ValueError):
        partitioned.read_partition_range(spark, os.path.join(root, "report"), "2014-03-03", None)


def test_one_of_two_runs_gets_the_lock(spark, scratch, monkeypatch):
    root, day = fresh(scratch, "race"), dt.date(2014, 3, 1)
    real, inside, most = snapshots.create_new, [], []

    def delayed(*args):
        time.sleep(0.5)  # both runs have seen a free lock by now
        return real(*args)

    monkeypatch.setattr(snapshots, "create_new", delayed)

    def run():
        try:
            with stages.window_lock(spark, root, day, day, lease_seconds=60, wait_seconds=0.1):
                inside.append(1)
                most.append(len(inside))
                time.sleep(1.5)
                inside.pop()
        except RuntimeError:
            most.append(0)

    for _ in range(2):  # the second time over, after a release
        most.clear()
        both = [threading.Thread(target=run) for _ in range(2)]
        for t in both:
            t.start()
        for t in both:
            t.join()
        assert sorted(most) == [0, 1]


def test_a_failed_renewal_lets_nobody_in(spark, scratch, monkeypatch):
    root, day = fresh(scratch, "renewal"), dt.date(2014, 3, 1)
    real, failures = snapshots._write_text, []

    def failing(spark, path, text):
        if "/locks/" in path and not text and len(failures) < 2:
            failures.append(path)
            raise OSError("made up for this test")
        real(spark, path, text)

    monkeypatch.setattr(snapshots, "_write_text", failing)
    with pytest.warns(UserWarning, match="not renewed"):
        with stages.window_lock(spark, root, day, day, lease_seconds=4):
            with pytest.raises(RuntimeError), stages.window_lock(spark, root, day, day, lease_seconds=4, wait_seconds=7):
                pass
    assert len(failures) == 2


def test_a_run_that_lost_its_lock_publishes_nothing(spark, scratch):
    root, day = fresh(scratch, "lost"), dt.date(2014, 3, 1)
    table = os.path.join(root, "t")
    with stages.window_lock(spark, root, day, day):
        snapshots.publish(spark.range(1), table)
        with open(os.path.join(root, "locks", f"{day}_{day}.000000002"), "w"):
            pass  # another run's claim
        with pytest.raises(stages.LockLost):
            snapshots.publish(spark.range(2), table)
    assert snapshots.read_current(spark, table).count() == 1


def test_replaced_days_are_read_in_one_scan(spark, scratch):
    table = os.path.join(fresh(scratch, "days"), "t")
    first = dt.date(2014, 3, 1)
    days = [first + dt.timedelta(days=i) for i in range(8)]

    def rows(value, *chosen):
        return spark.createDataFrame([(value, d) for d in chosen], "value int, pickup_date date")

    def stored():
        return {r.pickup_date: r.value for r in snapshots.read_current(spark, table).collect()}

    snapshots.publish(rows(-1, first), table, ["pickup_date"], replaces=(first, first))
    assert stored() == {first: -1}  # no whole snapshot below
    snapshots.publish(rows(0, None, *days), table, ["pickup_date"])
    replacing = [threading.Thread(target=lambda i=i: snapshots.publish(rows(i, days[i]), table, ["pickup_date"], replaces=(days[i],) * 2)) for i in range(1, 7)]
    for t in replacing:
        t.start()
    for t in replacing:
        t.join()
    assert stored() == {None: 0, **{d: i if i < 7 else 0 for i, d in enumerate(days)}}
    snapshots.publish(rows(9), table, ["pickup_date"], replaces=(days[2], days[4]))  # days that became empty
    assert stored() == {None: 0, **{d: i if i < 7 else 0 for i, d in enumerate(days) if not 2 <= i <= 4}}
    plan = snapshots.read_current(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "snapshot" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_window_run_is_idempotent_and_locked(spark, sf0001, scratch):
    root = fresh(scratch, "run")
    trips = read_trips(spark, sf0001)
    first = stages.trip_window_run(trips, root)
    second = stages.trip_window_run(trips, root)
    assert same_rows(first, second) and first.count() <= 30
    raw = partitioned.read_table_rows(spark, os.path.join(root, "raw_trips"))
    assert same_rows(raw.select(*TRIP_COLUMNS), window.extract_date_range(trips))
    enriched = partitioned.read_table_rows(spark, os.path.join(root, "enriched")).select(*ENRICHED_COLUMNS)
    assert enriched.count() == cleaning.clean_trips(trips).count()
    with stages.window_lock(spark, root, dt.date(2014, 3, 1), dt.date(2014, 3, 7), lease_seconds=4):
        time.sleep(5)  # the holder keeps renewing its lease
        with pytest.raises(RuntimeError):
            stages.trip_window_run(trips, root, lock_wait_seconds=3)
    # a run that died leaves a lapsed lease behind: a restart takes it over
    lock = os.path.join(root, "locks", "2014-03-01_2014-03-07.000000999")
    with open(lock, "w"):
        pass
    with pytest.raises(RuntimeError):
        stages.trip_window_run(trips, root, lock_wait_seconds=1)
    os.utime(lock, (time.time() - 61,) * 2)
    assert same_rows(stages.trip_window_run(trips, root, lock_wait_seconds=3), first)
    with pytest.raises(ValueError):
        stages.trip_window_run(trips, root, "2014-03-01", "not-a-date")


def test_quarantine_is_stored_apart_and_complete(spark, sf001, scratch):
    loc = os.path.join(fresh(scratch, "quarantine"), "t")
    trips = read_trips(spark, sf001)
    rejected = partitioned.quarantine_split(trips, loc)
    stored = snapshots.read_current(spark, loc)
    kept = stored.filter("verdict = 'kept'").select(*TRIP_COLUMNS)
    assert same_rows(rejected, cleaning.quarantine_rejected_trips(trips))
    assert same_rows(kept.unionByName(rejected.select(*TRIP_COLUMNS)), window.extract_date_range(trips))
    assert same_rows(kept, cleaning.apply_rules(window.extract_date_range(trips), cleaning.default_rules()))
    plan = stored.filter("verdict = 'rejected'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
