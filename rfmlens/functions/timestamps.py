"""Wall-clock timestamp parsing and elapsed-day arithmetic, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'; the cast then rejects impossible dates.
_WALLCLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_wallclock(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; anything but a real calendar time in the two formats is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_WALLCLOCK), c.try_cast("timestamp_ntz"))


def whole_days_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed 24-hour periods from ``earlier`` to ``later``, remainder dropped (26 h is 1)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.extract(F.lit("DAY"), a - b).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed seconds from ``earlier`` to ``later`` with microseconds; negative when it is later."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    part = {unit: F.extract(F.lit(unit), a - b) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("bigint") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return (minutes * 60 + part["SECOND"]).cast("decimal(20,6)")
