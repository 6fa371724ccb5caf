"""Sensor arithmetic: speed units, rounding and heart-rate zones, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewire.functions.columns import as_column

DEFAULT_BIRTH_YEAR = 1994

# Lower limits of heart-rate zones 2 to 5, as fractions of the age-predicted maximum.
HR_ZONE_LIMITS = (0.6, 0.7, 0.8, 0.9)

N_ZONES = len(HR_ZONE_LIMITS) + 1


def speed_fallback(speed: Column | str = "speed", enhanced_speed: Column | str = "enhanced_speed") -> Column:
    """``speed``, or ``enhanced_speed`` when ``speed`` is null; a speed of 0 is kept."""
    return F.coalesce(as_column(speed), as_column(enhanced_speed))


def ms_to_kmh(speed_ms: Column | str) -> Column:
    """Metres per second to kilometres per hour."""
    return as_column(speed_ms) * 3.6


def round_half_away(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, half away from zero, always returning a double.

    Scaling first and rounding to an integer keeps the result identical to SQL engines
    that round binary doubles, instead of rounding a shortest decimal rendering.
    """
    scale = float(10 ** places)
    return F.round(as_column(value).cast("double") * scale) / scale


def mean_half_away(total: Column | str, count: Column | str, places: int) -> Column:
    """``total / count`` rounded to ``places`` decimals, half away from zero; null for a count of 0.

    ``total`` is a decimal with at most ``places`` decimals. The quotient is rounded in whole
    numbers, so an exact tie such as 77.1 / 4 = 19.275 is seen as one.
    """
    units = (F.abs(as_column(total)) * 10**places).cast("bigint")
    twice = F.nullif(as_column(count) * 2, F.lit(0))
    doubled = units * 2 + as_column(count)
    return F.signum(as_column(total)) * ((doubled - doubled % twice) / twice) / float(10**places)


def age_max_heart_rate(date: Column | str, birth_year: Column | int = DEFAULT_BIRTH_YEAR) -> Column:
    """Age-predicted maximum heart rate, ``220 - (year(date) - birth_year)``.

    Age counts calendar-year boundaries, so it steps on 1 January.
    """
    birth = birth_year if isinstance(birth_year, Column) else F.lit(birth_year)
    return (F.lit(220) - (F.year(as_column(date)) - birth)).cast("bigint")


def percent_of_max(heart_rate: Column | str, max_heart_rate: Column) -> Column:
    """Heart rate as a 0-1 fraction of the maximum; null when either is null or the maximum is 0."""
    return F.try_divide(as_column(heart_rate).cast("double"), max_heart_rate.cast("double"))


def hr_zone(fraction: Column | str, limits: tuple[float, ...] = HR_ZONE_LIMITS) -> Column:
    """Zone number 1..len(limits)+1 of a fraction; null stays null.

    Zone 1 is below the first limit, the last zone is at or above the last limit.
    """
    f = as_column(fraction)
    expr = F.when(f < limits[0], F.lit(1))
    for k, limit in enumerate(limits[1:], start=2):
        expr = expr.when(f < limit, F.lit(k))
    return expr.when(f.isNotNull(), F.lit(len(limits) + 1))
