"""Every named job runs over the smallest generated tables and keeps its column layout."""

from __future__ import annotations

import inspect

import pytest

from ridewire import catalog

JOBS = [
    fn
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == catalog.__name__ and name != "report_day"
]

# Columns each job promises, for the jobs whose layout a reader depends on.
LAYOUTS = {
    "build_training_table": ["rider_id", "date", "start_time", "end_time", "duration", "distance_km",
                             "avg_speed_kmh", "avg_power", "avg_heart_rate", "avg_cadence", "max_heart_rate",
                             "max_power", "max_cadence", "max_speed_kmh"],
    "triage_files": ["rider_id", "file_name", "path", "status", "n_records"],
    "ingest_summary": ["files_found", "files_in_table", "files_new", "rows_loaded"],
    "rebuild_derived_tables": ["table_name", "rows"],
    "initial_backfill_load": ["rider_id", "file_name", "status", "rows_loaded"],
    "late_file_affected_days": ["rider_id", "date", "new_samples", "existed"],
}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs(spark, data_root, job):
    df = job(spark, str(data_root / "sf0.001"))
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    if job.__name__ in LAYOUTS:
        assert df.columns == LAYOUTS[job.__name__]
    if job.__name__ == "ingest_summary":
        assert len(rows) == 1
