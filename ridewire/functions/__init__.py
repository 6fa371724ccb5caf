"""Column expressions: time zones, units, rounding, heart-rate zones, labels, file names."""

from ridewire.functions.files import (
    IN_PROGRESS_NAME,
    file_basename,
    is_activity_candidate,
    parent_folder,
    rider_from_path,
)
from ridewire.functions.labels import format_duration, integer_text, one_place
from ridewire.functions.metrics import (
    DEFAULT_BIRTH_YEAR,
    HR_ZONE_LIMITS,
    N_ZONES,
    age_max_heart_rate,
    hr_zone,
    mean_half_away,
    ms_to_kmh,
    percent_of_max,
    round_half_away,
    speed_fallback,
)
from ridewire.functions.time import (
    DEFAULT_TIME_ZONE,
    date_text,
    instant_prefilter,
    local_date,
    parse_date,
    seconds_of_day,
    time_of_day,
    to_local_timestamp,
    utc_wall_clock,
    year_bounds,
)

__all__ = [
    "DEFAULT_BIRTH_YEAR",
    "DEFAULT_TIME_ZONE",
    "HR_ZONE_LIMITS",
    "IN_PROGRESS_NAME",
    "N_ZONES",
    "age_max_heart_rate",
    "date_text",
    "file_basename",
    "format_duration",
    "hr_zone",
    "instant_prefilter",
    "integer_text",
    "is_activity_candidate",
    "local_date",
    "mean_half_away",
    "ms_to_kmh",
    "one_place",
    "parse_date",
    "parent_folder",
    "percent_of_max",
    "rider_from_path",
    "round_half_away",
    "seconds_of_day",
    "speed_fallback",
    "time_of_day",
    "to_local_timestamp",
    "utc_wall_clock",
    "year_bounds",
]
