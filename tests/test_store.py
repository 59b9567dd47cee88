import datetime as dt
import os

import pytest

from fleetpulse.schemas import STORED_SUMMARY, STORED_SUMMARY_NAMES, SUMMARY_NAMES
from fleetpulse.sources.summary_store import (create_summary_table, read_summaries, replace_days,
                                              replace_range, upsert_summaries)

H = dt.datetime


def summary(id, key, hour, value=1.0):
    row = {n: None for n in STORED_SUMMARY_NAMES}
    row.update(id=id, journey_date_line_ref=key, hour=hour, line_ref="1", direction_ref="INBOUND",
               num_points=3, num_points_stationary=1, time_total_hrs=value, speed_mean_mph=value)
    return row


def frame(spark, rows, with_id=True):
    df = spark.createDataFrame([tuple(r[n] for n in STORED_SUMMARY_NAMES) for r in rows],
                               STORED_SUMMARY)
    return df if with_id else df.select(*SUMMARY_NAMES)


def table(spark, path):
    return {(r.journey_date_line_ref, r.hour): r for r in read_summaries(spark, path).collect()}


@pytest.fixture()
def store(spark, workdir):
    path = os.path.join(workdir, "summaries")
    create_summary_table(spark, frame(spark, [
        summary(1, "a", H(2024, 3, 4, 8)), summary(2, "b", H(2024, 3, 4, 9)),
        summary(3, "c", H(2024, 3, 5, 8)), summary(4, "d", H(2024, 3, 6, 8)),
        summary(5, None, None),
    ]), path)
    return path


def test_upsert_replaces_keys_and_is_idempotent(spark, store):
    new = frame(spark, [summary(0, "a", H(2024, 3, 4, 8), 2.0), summary(0, "b", H(2024, 3, 4, 9)),
                        summary(0, "e", H(2024, 3, 4, 10))], with_id=False)
    upsert_summaries(spark, store, new)
    t = table(spark, store)
    keys = sorted((k for k, _ in t), key=str)
    assert keys == sorted(["a", "b", "c", "d", "e", None], key=str)
    assert t[("a", H(2024, 3, 4, 8))].time_total_hrs == 2.0
    assert t[("b", H(2024, 3, 4, 9))].id == 2          # written again unchanged: id kept
    assert t[("c", H(2024, 3, 5, 8))].id == 3
    ids = [r.id for r in t.values()]
    assert len(set(ids)) == len(ids)
    before = sorted(map(tuple, read_summaries(spark, store).collect()), key=str)
    upsert_summaries(spark, store, new)
    assert sorted(map(tuple, read_summaries(spark, store).collect()), key=str) == before


def test_replace_range_drops_stale_rows_and_keeps_the_rest(spark, store):
    new = frame(spark, [summary(0, "a", H(2024, 3, 4, 8), 3.0)], with_id=False)
    replace_range(spark, store, new, H(2024, 3, 4), H(2024, 3, 6))
    t = table(spark, store)
    assert sorted((k for k, _ in t), key=str) == sorted(["a", "d", None], key=str)
    assert t[("a", H(2024, 3, 4, 8))].time_total_hrs == 3.0
    assert t[("d", H(2024, 3, 6, 8))].id == 4
    before = sorted(map(tuple, read_summaries(spark, store).collect()), key=str)
    replace_range(spark, store, new, H(2024, 3, 4), H(2024, 3, 6))
    assert sorted(map(tuple, read_summaries(spark, store).collect()), key=str) == before


def test_partial_day_range_keeps_other_hours(spark, store):
    replace_range(spark, store, frame(spark, [], with_id=False), H(2024, 3, 4, 9), H(2024, 3, 4, 10))
    keys = {k for k, _ in table(spark, store)}
    assert keys == {"a", "c", "d", None}


def test_replace_days_and_refused_bounds(spark, store):
    replace_days(spark, store, frame(spark, [], with_id=False), [dt.date(2024, 3, 5)])
    assert {k for k, _ in table(spark, store)} == {"a", "b", "d", None}
    with pytest.raises(ValueError):
        replace_range(spark, store, frame(spark, [], with_id=False), H(2024, 3, 4, 0, 30), H(2024, 3, 5))


def test_upsert_reaches_undated_twins(spark, store):
    new = frame(spark, [summary(0, "z", H(2024, 3, 4, 8))], with_id=False)
    upsert_summaries(spark, store, new)
    assert {k for k, _ in table(spark, store)} == {"a", "b", "c", "d", "z", None}
    create = frame(spark, [summary(9, "u", None)])
    create.write.mode("append").partitionBy().parquet(os.path.join(store, "departure_date=__HIVE_DEFAULT_PARTITION__"))
    upsert_summaries(spark, store, frame(spark, [summary(0, "u", H(2024, 3, 5, 8))], with_id=False))
    rows = [r for r in read_summaries(spark, store).collect() if r.journey_date_line_ref == "u"]
    assert len(rows) == 1 and rows[0].hour == H(2024, 3, 5, 8)


def test_rewrites_read_only_their_date_partitions(spark, store):
    from fleetpulse.sources.summary_store import rows_on_dates

    scan = rows_on_dates(read_summaries(spark, store), [dt.date(2024, 3, 5)])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(departure_date" in plan
    assert [r.journey_date_line_ref for r in scan.collect()] == ["c"]


def test_upsert_removes_a_twin_stored_on_another_date(spark, store):
    upsert_summaries(spark, store, frame(spark, [summary(0, "c", H(2024, 3, 7, 8), 9.0)], with_id=False))
    rows = [r for r in read_summaries(spark, store).collect() if r.journey_date_line_ref == "c"]
    assert [(r.hour, r.time_total_hrs) for r in rows] == [(H(2024, 3, 7, 8), 9.0)]
    assert read_summaries(spark, store).count() == 5


def test_ids_are_never_issued_again(spark, store):
    issued = set()
    for key in "xyz":
        upsert_summaries(spark, store, frame(spark, [summary(0, key, H(2024, 3, 8, 8))], with_id=False))
        (id,) = [r.id for r in read_summaries(spark, store).collect() if r.journey_date_line_ref == key]
        assert id > max(issued, default=5)
        issued.add(id)
        replace_days(spark, store, frame(spark, [], with_id=False), [dt.date(2024, 3, 8)])
