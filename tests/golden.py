"""A small hand-checked sample set: two rides merging on one day, a ride over midnight,
both daylight-saving changes, an all-null sample and exact zone boundaries.

Values are made up for the tests; expected marts were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# (file, first UTC instant, n, heart_rate, power, cadence, speed, enhanced_speed)
SEGMENTS = [
    ("a.fit", dt.datetime(2023, 4, 4, 16, 33, 6, tzinfo=UTC), 60, 100, 100, 80, 5.0, 9.0),
    ("a.fit", dt.datetime(2023, 4, 4, 16, 34, 6, tzinfo=UTC), 60, 140, 201, 90, None, 10.0),
    ("a.fit", dt.datetime(2023, 4, 4, 16, 35, 6, tzinfo=UTC), 60, None, 0, 0, 0.0, 7.0),
    ("b.fit", dt.datetime(2023, 4, 4, 22, 0, 0, tzinfo=UTC), 60, 180, 301, 100, 12.0, None),
    ("c.fit", dt.datetime(2024, 1, 1, 4, 59, 30, tzinfo=UTC), 60, 114, 150, 85, 8.0, 8.0),
    ("d.fit", dt.datetime(2024, 3, 10, 6, 59, 30, tzinfo=UTC), 60, 133, 180, 88, 9.0, 9.0),
    ("e.fit", dt.datetime(2024, 6, 1, 12, 0, 0, tzinfo=UTC), 1, None, None, None, None, None),
    ("f.fit", dt.datetime(2024, 11, 3, 5, 30, 0, tzinfo=UTC), 10, 152, 220, 92, 10.0, 10.0),
    ("f.fit", dt.datetime(2024, 11, 3, 6, 30, 0, tzinfo=UTC), 10, 171, 260, 96, 11.0, 11.0),
]

RIDER = 7


def rows() -> list[tuple]:
    out = []
    for name, start, n, hr, pw, cad, sp, esp in SEGMENTS:
        for i in range(n):
            out.append((RIDER, name, start + dt.timedelta(seconds=i), hr, pw, cad, sp, esp))
    return out


D = dt.date
# Expected training mart (date, start, end, duration, km, avg km/h, avg W, avg bpm, avg rpm,
# max bpm, max W, max rpm, max km/h).
TRAINING = [
    (D(2024, 11, 3), "01:30:00", "01:30:09", 9, 0.2, 37.8, 240.0, 162.0, 94.0, 171.0, 260.0, 96.0, 39.6),
    (D(2024, 6, 1), "08:00:00", "08:00:00", 0, None, None, None, None, None, None, None, None, None),
    (D(2024, 3, 10), "01:59:30", "03:00:29", 3659, 0.5, 32.4, 180.0, 133.0, 88.0, 133.0, 180.0, 88.0, 32.4),
    (D(2024, 1, 1), "00:00:00", "00:00:29", 29, 0.2, 28.8, 150.0, 114.0, 85.0, 114.0, 150.0, 85.0, 28.8),
    (D(2023, 12, 31), "23:59:30", "23:59:59", 29, 0.2, 28.8, 150.0, 114.0, 85.0, 114.0, 150.0, 85.0, 28.8),
    (D(2023, 4, 4), "12:33:06", "18:00:59", 19673, 1.6, 24.3, 151.0, 140.0, 68.0, 180.0, 301.0, 100.0, 43.2),
]

# Expected zone counts per date.
ZONES = {
    D(2024, 11, 3): (0, 0, 0, 10, 10),
    D(2024, 3, 10): (0, 0, 60, 0, 0),
    D(2024, 1, 1): (0, 30, 0, 0, 0),
    D(2023, 12, 31): (30, 0, 0, 0, 0),
    D(2023, 4, 4): (60, 0, 60, 0, 60),
}
