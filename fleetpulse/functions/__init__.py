"""Column expressions: pure functions from Columns to a Column, all JVM-side."""

from fleetpulse.functions.geodesic import geodesic_miles, geodesic_solution
from fleetpulse.functions.keys import departure_hour, journey_key, vehicle_journey_date_key

__all__ = [
    "geodesic_miles", "geodesic_solution", "departure_hour", "journey_key",
    "vehicle_journey_date_key",
]
