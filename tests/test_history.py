import datetime as dt
import os

from pyspark.sql import functions as F

from fleetpulse.plans.ingest import ingest_polls
from fleetpulse.sources.history import location_range_scan, read_history
from tests.fixtures import activity_xml, document_xml, golden_rows, locations_df, polls_df


def _docs():
    """Polls made up for the test, including an error page and a bad bearing."""
    return [document_xml([activity_xml(item="a"), activity_xml(item="b")]),
            document_xml([activity_xml(item="c", bearing=""), activity_xml(item="d")]),
            "<html><body>error</body></html>",
            document_xml([activity_xml(item="e")], [activity_xml(item="f")])]


def test_ingest_ids_above_history_and_rerun_adds_nothing(spark, workdir):
    base = os.path.join(workdir, "base")
    locations_df(spark, golden_rows()).write.parquet(base)
    hist, log, quar = (os.path.join(workdir, n) for n in ("hist", "log", "quar"))
    polls = polls_df(spark, _docs())
    got = ingest_polls(spark, polls, [base], hist, log, quar).collect()
    assert [r.entry_id for r in sorted(got, key=lambda r: r.id)] == ["a", "b", "d", "e", "f"]
    assert min(r.id for r in got) > 14
    again = ingest_polls(spark, polls, [base], hist, log, quar).collect()
    assert again == []
    history = read_history(spark, [base, hist])
    assert history.count() == 14 + 5
    q = {(r.poll_seq, r.position): r.reason for r in spark.read.parquet(quar).collect()}
    assert q == {(2, 0): "bad_number", (3, None): "namespace"}
    later = polls_df(spark, [document_xml([activity_xml(item="g")])], start=dt.datetime(2024, 1, 16))
    later = later.withColumn("poll_seq", F.lit(9).cast("long"))
    (g,) = ingest_polls(spark, later, [base], hist, log, quar).collect()
    assert g.id > max(r.id for r in got)


def test_range_scan_prunes_departure_partitions(spark, workdir):
    hist = os.path.join(workdir, "hist")
    (locations_df(spark, golden_rows()).withColumn("departure_date", F.to_date("origin_aimed_departure_time"))
     .write.partitionBy("departure_date").parquet(hist))
    scan = location_range_scan(read_history(spark, [hist]), dt.datetime(2024, 1, 15, 8, 45),
                               dt.datetime(2024, 1, 15, 9))
    assert sorted(r.id for r in scan.collect()) == [7, 8, 9, 10, 11]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(departure_date" in plan


def test_replay_after_lost_log_appends_nothing(spark, workdir):
    import shutil

    hist, log, quar = (os.path.join(workdir, n) for n in ("hist", "log", "quar"))
    polls = polls_df(spark, _docs())
    first = ingest_polls(spark, polls, [], hist, log, quar).count()
    # The log of that run is lost, as if the job had died before writing it.
    shutil.rmtree(log)
    assert ingest_polls(spark, polls, [], hist, log, quar).count() == 0
    assert read_history(spark, [hist]).count() == first


def test_replay_after_half_an_append_completes_it(spark, workdir):
    import shutil

    hist, log, quar = (os.path.join(workdir, n) for n in ("hist", "log", "quar"))
    polls = polls_df(spark, [document_xml([
        activity_xml(item="a"), activity_xml(item="b", departure="2024-01-16T08:15:00+00:00"),
        activity_xml(item="c", bearing="")])])
    ingest_polls(spark, polls, [], hist, log, quar)
    rows = sorted((r.id, r.entry_id) for r in read_history(spark, [hist]).collect())
    # As if the job had died with one of two days written, and no log.
    shutil.rmtree(log)
    shutil.rmtree(os.path.join(hist, "departure_date=2024-01-16"))
    spark.catalog.clearCache()
    (added,) = ingest_polls(spark, polls, [], hist, log, quar).collect()
    assert added.entry_id == "b"
    assert sorted((r.id, r.entry_id) for r in read_history(spark, [hist]).collect()) == rows
    assert spark.read.parquet(quar).count() == 1


def test_bounds_with_an_offset_and_fractions():
    from fleetpulse.sources.history import as_datetime

    assert as_datetime("2024-03-05T08:00:00.25+01:00") == dt.datetime(2024, 3, 5, 7, 0, 0, 250000)
    assert as_datetime(dt.date(2024, 3, 5)) == dt.datetime(2024, 3, 5)
