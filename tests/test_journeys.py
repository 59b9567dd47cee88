import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import journey_sql, journeys
from fleetpulse.operators.journey_stats import (journey_metadata, journey_summaries,
                                                journey_summaries_approx)
from fleetpulse.operators.journeys import (consecutive_pairs, dedup_reports, journey_segments,
                                           ordered_journeys, preprocess_locations,
                                           with_departure_hour)
from tests.compare import assert_same_rows, duckdb_frame
from tests.fixtures import golden_rows, locations_df

GOLDEN = {
    "OPER_2024-01-15T08:151705306500_8_A": ("V1", 3, 1, 0.033333, 0.276619, 8.298571, 6.915478, 12.447863),
    "OPER_2024-01-15T08:451705308300_8_B": ("V3", 1, 0, 0.016667, 0.276619, 16.597146, 16.597146, 16.597146),
    "OPER_2024-01-15T09:001705309200_8_E": ("V7", 1, 1, 0.25, 0.0, 0.0, 0.0, 0.0),
}


def test_golden_preprocessing(spark):
    kept = preprocess_locations(locations_df(spark, golden_rows()))
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8, 10, 11, 13, 14]
    seq = {r.id: r.seq for r in kept.collect()}
    assert [seq[i] for i in (1, 4, 3, 5, 6)] == [1, 2, 3, 4, 5]


def test_golden_summaries(spark):
    got = {r.journey_date_line_ref: r for r in journey_summaries(locations_df(spark, golden_rows())).collect()}
    assert set(got) == set(GOLDEN)
    for key, (vehicle, n, stat, hrs, miles, med, mean, mx) in GOLDEN.items():
        r = got[key]
        assert (r.vehicle_ref, r.num_points, r.num_points_stationary) == (vehicle, n, stat)
        for a, b in [(r.time_total_hrs, hrs), (r.dist_total_miles, miles), (r.speed_med_mph, med),
                     (r.speed_mean_mph, mean), (r.speed_max_mph, mx)]:
            assert abs(a - b) < 5e-6, (key, a, b)
        assert r.num_points_stationary <= r.num_points


def test_zero_time_only_journey_has_metadata_but_no_summary(spark):
    df = locations_df(spark, golden_rows())
    meta = {r.journey_date_line_ref for r in journey_metadata(ordered_journeys(df)).collect()}
    assert "OPER_2024-01-15T08:551705308900_8_D" in meta
    summ = {r.journey_date_line_ref for r in journey_summaries(df).collect()}
    assert "OPER_2024-01-15T08:551705308900_8_D" not in summ


def test_result_ignores_order_partitioning_and_reserved_reports(spark):
    rows = golden_rows()
    base = sorted(map(tuple, journey_summaries(locations_df(spark, rows)).collect()))
    shuffled = locations_df(spark, list(reversed(rows))).repartition(5)
    assert sorted(map(tuple, journey_summaries(shuffled).collect())) == base
    again = [dict(r, id=r["id"] + 100) for r in rows]
    doubled = locations_df(spark, rows + again)
    assert sorted(map(tuple, journey_summaries(doubled).collect())) == base


def test_lines_that_share_a_key_are_one_journey(spark):
    first = golden_rows()[0]
    refs = [("1", "2_3"), ("1_2", "3")] * 2
    rows = [dict(first, id=i, line_ref=line, vehicle_journey_ref=ref,
                 timestamp=first["timestamp"] + dt.timedelta(minutes=i))
            for i, (line, ref) in enumerate(refs)]
    for early in (False, True):
        (row,) = journey_summaries(locations_df(spark, rows), collapse_copies_early=early).collect()
        assert row.num_points == 3


def test_copies_and_lines_with_one_prefix_are_spread(spark, monkeypatch):
    """Made-up flood: one hour of lines GB_0 to GB_39, with 300 copies of one report."""
    first = golden_rows()[0]
    rows = [dict(first, id=1000 * line + i, line_ref=f"GB_{line}", timestamp=first["timestamp"] + dt.timedelta(minutes=i))
            for line in range(40) for i in range(5)] + [dict(first, id=10**6 + i, line_ref="GB_0") for i in range(300)]
    flood = locations_df(spark, rows)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = []
        for limit in (1000, 100):
            monkeypatch.setattr(journeys, "CELL_REPORTS", limit)
            sizes.append([r["count"] for r in ordered_journeys(flood).groupBy(F.spark_partition_id()).count().collect()])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes[0] == [200] and sum(sizes[1]) == 200 and len(sizes[1]) >= 4


def test_dedup_keeps_equal_reports_of_other_hours(spark):
    kept = with_departure_hour(locations_df(spark, golden_rows())).transform(dedup_reports)
    ids = {r.id for r in kept.collect()}
    assert 2 not in ids and {8, 13} <= ids


def test_pairs_keep_zero_time_and_segments_drop_it(spark):
    df = locations_df(spark, golden_rows())
    pairs = consecutive_pairs(ordered_journeys(df)).collect()
    assert len(pairs) == 7
    segs = journey_segments(df).collect()
    assert len(segs) == 5


def test_approx_medians_within_rank_tolerance(spark):
    df = locations_df(spark, golden_rows())
    exact = {r.journey_date_line_ref: r for r in journey_summaries(df).collect()}
    approx = {r.journey_date_line_ref: r for r in journey_summaries_approx(df).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        e = exact[k]
        assert r.num_points == e.num_points and r.speed_mean_mph == e.speed_mean_mph
        assert e.speed_min_mph <= r.speed_med_mph <= e.speed_max_mph


def test_plan_shuffles_reports_once_and_segments_once(spark, sf001):
    df = journey_summaries(spark.read.parquet(os.path.join(sf001, "bus_location.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2, plan
    assert "hashpartitioning(hour" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" in plan


@pytest.mark.parametrize("name,function,key", [
    ("JOURNEY_SUMMARIES_SQL", lambda df: journey_summaries(df), ["journey_date_line_ref"]),
    ("PREPROCESS_LOCATIONS_SQL", lambda df: preprocess_locations(df), ["id"]),
    ("JOURNEY_SEGMENTS_SQL",
     lambda df: journey_segments(df).select("journey_date_line_ref", "seq", "time", "dist", "speed"),
     ["journey_date_line_ref", "seq"]),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, name, function, key, folder):
    from tests.conftest import data_root
    path = os.path.join(data_root(), folder, "bus_location.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    expected = duckdb_frame(getattr(journey_sql, name), {"bus_location": path})
    assert_same_rows(function(spark.read.parquet(path)), expected, key)


def test_range_equals_union_of_its_hours(spark):
    import datetime as dt

    from fleetpulse.plans.summarise import summaries_for_range

    df = locations_df(spark, golden_rows())
    whole = summaries_for_range(df, dt.datetime(2024, 1, 15, 8), dt.datetime(2024, 1, 15, 10))
    parts = [summaries_for_range(df, dt.datetime(2024, 1, 15, h), dt.datetime(2024, 1, 15, h + 1))
             for h in (8, 9)]
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts[0].union(parts[1]).collect()))
    assert whole.count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collapsing_copies_early_gives_the_same_summaries(spark, folder):
    from tests.conftest import data_root
    path = os.path.join(data_root(), folder, "bus_location.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    expected = duckdb_frame(journey_sql.JOURNEY_SUMMARIES_SQL, {"bus_location": path})
    got = journey_summaries(spark.read.parquet(path), collapse_copies_early=True)
    assert_same_rows(got, expected, ["journey_date_line_ref"])
    golden = locations_df(spark, golden_rows())
    key = lambda r: r.journey_date_line_ref
    assert sorted(journey_summaries(golden, collapse_copies_early=True).collect(), key=key) == \
        sorted(journey_summaries(golden).collect(), key=key)


def test_more_reports_take_more_tasks_not_larger_ones(spark, monkeypatch):
    """Made-up journeys of 40 lines; adaptive execution would put them all into one task."""
    monkeypatch.setattr(journeys, "REPORTS_A_TASK", 20)
    made = spark.range(2000).selectExpr(
        "id", "timestamp'2024-03-04 10:00:00' + make_interval(0, 0, 0, 0, 0, id div 40) AS timestamp", "concat('L', id % 40) AS line_ref",
        "'OUTBOUND' AS direction_ref", "'KTRX' AS operator_ref",
        "timestamp'2024-03-04 10:00:00' + make_interval(0, 0, 0, 0, 0, id % 40) AS origin_aimed_departure_time",
        "53.0 + id / 1e5 AS vehicle_lat", "-2.9D AS vehicle_lon", "1.0D AS vehicle_bearing", "'7' AS vehicle_journey_ref")
    rows = journeys.ordered_journeys(made).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in rows.groupBy("task").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 400
    assert journeys.spread(made, 2000, ["line_ref"]).rdd.getNumPartitions() == 100
