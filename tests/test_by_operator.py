"""Each operator's summaries equal those of its reports alone."""

from pyspark.sql import functions as F

from fleetpulse.operators.hour_stats import hour_summaries
from fleetpulse.operators.journey_stats import journey_summaries
from fleetpulse.plans import runs


def _rows(df):
    """Rows as sorted texts, with doubles rounded: sums depend on the order of their terms."""
    doubles = {c: F.round(c, 6) for c, t in df.dtypes if t == "double"}
    return sorted(str(tuple(r)) for r in df.withColumns(doubles).collect())


def test_operators_are_summarised_apart(spark, sf0001):
    locations = runs.all_operators(spark, sf0001)
    journeys = runs.run_journey_summaries_by_operator(spark, sf0001).cache()
    hours = runs.run_hour_summaries_by_operator(spark, sf0001).cache()
    operators = [r.operator_ref for r in locations.select("operator_ref").distinct().collect()]
    found = {r.operator_ref for r in journeys.select("operator_ref").distinct().collect()}
    assert found == set(operators) - {None} and len(found) > 2
    for operator in found:
        own = journey_summaries(locations.where(F.col("operator_ref") == operator)).cache()
        of = F.col("operator_ref") == operator
        assert _rows(journeys.where(of).drop("operator_ref")) == _rows(own)
        assert _rows(hours.where(of).drop("operator_ref")) == _rows(hour_summaries(own))
