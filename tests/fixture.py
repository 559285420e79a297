"""A small hand-built set of dialer tables whose scorecard is worked out by hand.

All names, hosts and rows are made up for the tests. Day under test: 2024-01-15.
"""

from __future__ import annotations

import datetime as dt

from dialmetrics import schemas
from dialmetrics.sources.tables import DialerTables

DAY = dt.date(2024, 1, 15)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


REGISTRY = [
    # pr, server_ip, activate_report, live_date, dialer_url, portal_url, changed
    ("east", "192.0.2.1", "Y", "2023-05-14", "https://east.example.com:8443/x", None, None),
    ("west", "192.0.2.2", "n", "2023-5-4", "see http://west.example/x", None, None),
    ("off", "192.0.2.3", "N", "TBD", "https://off.example", None, None),
    ("blank", "192.0.2.4", "", None, None, None, None),
    ("nohost", "", "Y", "2023-02-30", "HTTP://NOHOST.example", None, None),
]

USERS = [
    ("east", "u1", "Ana"), ("east", "u2", "Ben"), ("east", "u3", "Cy"), ("east", "u5", "Eve"),
    ("east", "u5", "Eve B"), ("west", "u1", "Fay"), ("off", "u1", "Gus"),
]

STATUSES = [
    ("east", "SALE", "Y", "Y"), ("east", "NI", "Y", "N"), ("east", "DROP", "N", "N"), ("west", "SALE", "Y", "Y"),
]

CAMPAIGN_STATUSES = [
    ("east", "c1", "APPT", "Y"), ("east", "c2", "APPT", "Y"), ("east", "c1", "SALE", "Y"), ("west", "c1", "APPT", "N"),
]

ACTIVITY = [
    # call_center, user, event_time, status, wait, talk, pause, dispo, dead
    ("east", "u1", "2024-01-14 23:59:59", "SALE", 99, 99, 99, 99, 99),
    ("east", "u1", "2024-01-15 00:00:00", "SALE", 10, 1800, 60, 20, 0),
    ("east", "u1", "2024-01-15 12:00:00", "APPT", 20, 900, 0, 10, 5),
    ("east", "u1", "2024-01-15 23:59:59", "A", None, 15, 0, 0, 0),
    ("east", "u1", "2024-01-16 00:00:00", "SALE", 99, 99, 99, 99, 99),
    ("east", "u2", "2024-01-15 09:00:00", None, 7, 100, 0, 0, None),
    ("east", "u5", "2024-01-15 10:00:00", "SALE", 0, 3600, 0, 0, 0),
    ("east", "u9", "2024-01-15 11:00:00", "SALE", 1, 1, 1, 1, 1),
    ("west", "u1", "2024-01-15 08:00:00", "APPT", 1, 359, 0, 0, 0),
    ("off", "u1", "2024-01-15 08:00:00", "SALE", 1, 1, 1, 1, 1),
]

CALLS = [
    ("east", "u1", "SALE"), ("east", "u1", "APPT"), ("east", "u1", "DROP"), ("east", "u1", "ADC"),
    ("east", "u1", None), ("east", "u3", "SALE"), ("east", None, "DROP"), ("west", "u1", "DROP"),
]

#: Expected scorecard of the active tenants (east, west) for DAY.
EXPECTED = {
    ("east", "u1", "Ana", 5, 1, 1, 2, 1, 1, 15.0, DAY, 0.7889),
    ("east", "u2", "Ben", 0, 0, 0, 0, 0, 0, 7.0, DAY, 0.0),
    ("east", "u5", "Eve", 0, 0, 0, 1, 0, 0, 0.0, DAY, 2.0),
    ("east", "u5", "Eve B", 0, 0, 0, 1, 0, 0, 0.0, DAY, 2.0),
    ("west", "u1", "Fay", 1, 0, 1, 0, 0, 0, 1.0, DAY, 0.1),
}


def registry(spark):
    return spark.createDataFrame(REGISTRY, schemas.REGISTRY)


def tables(spark) -> DialerTables:
    users = spark.createDataFrame([(c, u, n, 1, "AGENTS", "Y") for c, u, n in USERS], schemas.DIALER_USERS)
    system = spark.createDataFrame([(c, s, s.title(), "Y", h, y, "Y") for c, s, h, y in STATUSES], schemas.SYSTEM_STATUSES)
    campaign = spark.createDataFrame(
        [(c, k, s, s.title(), "N", y) for c, k, s, y in CAMPAIGN_STATUSES], schemas.CAMPAIGN_STATUSES
    )
    activity = spark.createDataFrame(
        [
            (c, i, u, "10.0.0.1", ts(t), None, "c1", p, w, k, d, e, s, None, "AGENTS")
            for i, (c, u, t, s, w, k, p, d, e) in enumerate(ACTIVITY)
        ],
        schemas.AGENT_LOG,
    )
    calls = spark.createDataFrame(
        [
            (c, f"1705320000.{i}", i, "c1", ts("2024-01-15 12:00:00"), 30, s, "5550100", u, "AGENTS", "AGENT", "MAIN", None)
            for i, (c, u, s) in enumerate(CALLS)
        ],
        schemas.CALL_LOG,
    )
    return DialerTables(calls, activity, users, system, campaign)
