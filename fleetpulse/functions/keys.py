"""Keys that group position reports into journeys.

All three need the session time zone to be UTC (see ``fleetpulse.session``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def departure_hour(departure: Column) -> Column:
    """The timetabled departure truncated to its hour; null stays null."""
    return F.date_trunc("hour", departure)


def vehicle_journey_date_key(departure: Column, journey_ref: Column) -> Column:
    """'yyyy-MM-dd_<journey ref>': journey refs recur daily, so tie them to the date."""
    return F.concat(F.date_format(departure, "yyyy-MM-dd"), F.lit("_"), journey_ref)


def journey_key(operator: Column, departure: Column, line: Column, journey_ref: Column) -> Column:
    """'<operator>_<yyyy-MM-ddTHH:mm><epoch seconds>_<line>_<journey ref>'.

    The departure minute is followed directly by its Unix epoch seconds (the stored
    keys were made that way). ``concat`` makes the key null when any part is null.
    """
    stamp = F.concat(F.date_format(departure, "yyyy-MM-dd'T'HH:mm"),
                     F.unix_seconds(departure).cast("string"))
    return F.concat(operator, F.lit("_"), stamp, F.lit("_"), line, F.lit("_"), journey_ref)
