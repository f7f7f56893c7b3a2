"""Small input tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from wingspan import schemas

D = dt.date
TS = dt.datetime


def files_df(spark, rows):
    """rows: (file_name, content, received_at)."""
    return spark.createDataFrame(rows, schemas.SENSOR_FILES)


def util_df(spark, rows):
    """rows: (aircraftid, timeid, flighthours, flightcycles, delayedminutes[, loaded_at])."""
    full = []
    for r in rows:
        aircraft, day, fh, fc, dm = r[:5]
        loaded = r[5] if len(r) > 5 else TS(2030, 1, 1)
        full.append((aircraft, day, fh, fc, 0.0, 0.0, 0, dm, 0, loaded))
    return spark.createDataFrame(full, schemas.AIRCRAFT_UTILIZATION)


def events_df(spark, rows):
    """rows: (maintenanceid, registration, subsystem, starttime, kind[, reported_at])."""
    full = []
    for r in rows:
        mid, reg, sub, start, kind = r[:5]
        reported = r[5] if len(r) > 5 else (start or TS(2030, 1, 1))
        full.append((mid, reg, "AAA", sub, start, 600, kind, reported))
    return spark.createDataFrame(full, schemas.MAINTENANCE_EVENTS)


def csv(*lines, eol="\n", trailing=False):
    text = eol.join(lines)
    return text + eol if trailing else text


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]
