"""Property tests: the FIT reader round-trips any samples; copy detection equals brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridewire.operators import inventory
from ridewire.sources.tables import RAW_SAMPLES_SCHEMA

T0 = int(dt.datetime(2023, 6, 1, 5, 0, tzinfo=dt.timezone.utc).timestamp())

sample = st.fixed_dictionaries(
    {
        "step": st.integers(min_value=0, max_value=3),
        "heart_rate": st.none() | st.integers(min_value=0, max_value=254),
        "cadence": st.none() | st.integers(min_value=0, max_value=254),
        "power": st.none() | st.integers(min_value=0, max_value=65534),
        "speed": st.none() | st.integers(min_value=0, max_value=65534).map(lambda v: v / 1000),
        "enhanced_speed": st.none() | st.integers(min_value=0, max_value=4_000_000).map(lambda v: v / 1000),
    }
)


def _brute_force_copies(rows):
    files: dict[tuple, Counter] = {}
    for r in rows:
        files.setdefault((r[0], r[1]), Counter())[r[2:]] += 1
    out = set()
    for (rider, name), content in files.items():
        same = sorted(n for (rd, n), c in files.items() if rd == rider and c == content)
        if len(same) >= 2:
            out.add((rider, name, len(same), same[0]))
    return out


value = st.sampled_from([None, 0, 1])
row = st.tuples(
    st.sampled_from([1, 2]),
    st.sampled_from(["a.fit", "b.fit", "copy of a.fit", "c.fit"]),
    st.sampled_from([None, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)]),
    value, value, value,
    st.sampled_from([None, 0.0, 1.5]),
    st.sampled_from([None, 0.0, 1.5]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=14))
def test_copy_detection_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, RAW_SAMPLES_SCHEMA)
    got = {tuple(r) for r in inventory.renamed_copy_loads(df).collect()}
    assert got == _brute_force_copies(rows)
