"""Properties of the journey summaries over generated report sets."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators.journey_stats import journey_summaries
from tests.fixtures import location_row, locations_df

BASE = dt.datetime(2024, 3, 4, 8, 0)

report = st.tuples(
    st.sampled_from(["A", "B", None]),            # journey ref
    st.integers(min_value=0, max_value=2),        # departure slot
    st.integers(min_value=0, max_value=40),       # minutes after departure
    st.integers(min_value=0, max_value=5),        # position step
    st.sampled_from(["1", "007"]),                # line
)


def _rows(spec):
    rows = []
    for i, (ref, slot, minute, step, line) in enumerate(spec, start=1):
        dep = BASE + dt.timedelta(minutes=25 * slot)
        rows.append(location_row(i, ref, dep, dep + dt.timedelta(minutes=minute),
                                 53.4 + step * 0.001, 0, f"V{slot}", line=line))
    return rows


def _result(spark, rows, partitions=None):
    df = locations_df(spark, rows)
    if partitions:
        df = df.repartition(partitions)
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in journey_summaries(df).collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_summaries_ignore_order_partitioning_and_reserved_reports(spark, spec, rnd):
    rows = _rows(spec)
    expected = _result(spark, rows)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    assert _result(spark, shuffled, partitions=3) == expected
    top = len(rows)
    again = [dict(r, id=r["id"] + top, vehicle_ref="other") for r in rows]
    assert _result(spark, rows + again) == expected
    for r in expected:
        assert 0 <= r[10] <= r[11]           # stationary segments <= segments
