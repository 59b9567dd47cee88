"""Small hand-built inputs for the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fleetpulse.schemas import LOCATION

D = dt.datetime


def location_row(id, ref, dep, ts, lat, bearing, vehicle, lon=-2.9, line="8",
                 direction="INBOUND", operator="OPER", **extra):
    row = {
        "id": id, "entry_id": f"e{id}", "timestamp": ts, "line_ref": line,
        "direction_ref": direction, "line_name": line, "operator_ref": operator,
        "origin_ref": "0001", "origin_name": "Depot", "destination_ref": "0002",
        "destination_name": "Market & Quay", "origin_aimed_departure_time": dep,
        "vehicle_lat": lat, "vehicle_lon": lon, "vehicle_bearing": float(bearing),
        "vehicle_journey_ref": ref, "vehicle_ref": vehicle,
    }
    row.update(extra)
    return row


def golden_rows():
    """Fourteen reports covering duplicates, ties, late reports and short journeys."""
    day = dt.date(2024, 1, 15)

    def t(h, m, s=0):
        return D.combine(day, dt.time(h, m, s))

    spec = [
        (1, "A", t(8, 15), t(8, 15), 53.400, 0, "V1"),
        (2, "A", t(8, 15), t(8, 15), 53.400, 0, "V9"),
        (3, "A", t(8, 15), t(8, 16), 53.401, 0, "V1"),
        (4, "A", t(8, 15), t(8, 15, 30), 53.401, 0, "V1"),
        (5, "A", t(8, 15), t(8, 16), 53.402, 10, "V1"),
        (6, "A", t(8, 15), t(8, 17), 53.405, 0, "V2"),
        (7, "B", t(8, 45), t(8, 45), 53.400, 0, "V3"),
        (8, "B", t(8, 45), t(8, 46), 53.404, 0, "V3"),
        (9, "C", t(8, 50), t(8, 50), 53.400, 0, "V4"),
        (10, "D", t(8, 55), t(8, 55), 53.400, 0, "V5"),
        (11, "D", t(8, 55), t(8, 55), 53.401, 0, "V5"),
        (12, None, t(8, 15), t(8, 20), 53.400, 0, "V6"),
        (13, "E", t(9, 0), t(8, 46), 53.404, 0, "V7"),
        (14, "E", t(9, 0), t(9, 1), 53.404, 0, "V7"),
    ]
    return [location_row(*s) for s in spec]


def locations_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LOCATION.fields) for r in rows], LOCATION)


SIRI = "http://www.siri.org.uk/siri"


def activity_xml(recorded="2024-01-15T08:15:00+00:00", item="e1", line="8",
                 direction="INBOUND", origin_name="Depot", lat="53.4", lon="-2.9",
                 bearing="0", departure="2024-01-15T08:15:00+00:00", journey="A",
                 vehicle="V1", prefix="", drop=()):
    """One VehicleActivity element; ``drop`` lists elements to leave out."""
    p = f"{prefix}:" if prefix else ""

    def el(name, value):
        if name in drop:
            return ""
        if value == "":
            return f"<{p}{name}/>"
        return f"<{p}{name}>{value}</{p}{name}>"

    location = "" if "VehicleLocation" in drop else (
        f"<{p}VehicleLocation>{el('Longitude', lon)}{el('Latitude', lat)}</{p}VehicleLocation>")
    return (f"<{p}VehicleActivity>{el('RecordedAtTime', recorded)}{el('ItemIdentifier', item)}"
            f"<{p}MonitoredVehicleJourney>{el('LineRef', line)}{el('DirectionRef', direction)}"
            f"{el('PublishedLineName', line)}{el('OperatorRef', 'OPER')}{el('OriginRef', '0001')}"
            f"{el('OriginName', origin_name)}{el('DestinationRef', '0002')}"
            f"{el('DestinationName', 'Market &amp; Quay')}"
            f"{el('OriginAimedDepartureTime', departure)}{location}{el('Bearing', bearing)}"
            f"{el('VehicleJourneyRef', journey)}{el('VehicleRef', vehicle)}"
            f"</{p}MonitoredVehicleJourney></{p}VehicleActivity>")


def document_xml(*deliveries, prefix="", namespace=SIRI):
    """A Siri document; each delivery is a list of activity XML strings."""
    p = f"{prefix}:" if prefix else ""
    ns = f' xmlns:{prefix}="{namespace}"' if prefix else f' xmlns="{namespace}"'
    body = "".join(f"<{p}VehicleMonitoringDelivery>{''.join(d)}</{p}VehicleMonitoringDelivery>"
                   for d in deliveries)
    return (f'<?xml version="1.0" encoding="UTF-8"?>\n<{p}Siri{ns} version="2.0">'
            f"<{p}ServiceDelivery>{body}</{p}ServiceDelivery></{p}Siri>")


def polls_df(spark, docs, operator="OPER", start=D(2024, 1, 15, 8, 20)):
    """Poll rows with poll_seq 1.. and polled_at one minute apart."""
    from fleetpulse.schemas import FEED_POLLS
    rows = []
    for i, d in enumerate(docs, start=1):
        op = operator if isinstance(operator, str) else operator[i - 1]
        rows.append((i, start + dt.timedelta(minutes=i), op, f"landing/{op}_{i}.xml", d))
    return spark.createDataFrame(rows, FEED_POLLS)
