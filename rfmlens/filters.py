"""The dashboard filter value shared by cohort and report operators."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportFilter:
    """One dashboard selection.

    ``segments``: ``None`` keeps every segment, an empty sequence keeps none.
    ``states``: an empty sequence keeps every state; ``None`` inside it selects null states.
    ``start`` / ``end``: inclusive purchase-date bounds; ``None`` leaves that side open, which
    is the same as the full purchase date range. Rows with a null purchase time never pass.
    """

    segments: tuple[str, ...] | None = None
    states: tuple[str | None, ...] = field(default_factory=tuple)
    start: _dt.date | None = None
    end: _dt.date | None = None

    def __post_init__(self) -> None:
        if self.segments is not None:
            object.__setattr__(self, "segments", tuple(self.segments))
        object.__setattr__(self, "states", tuple(self.states))
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))


def _as_date(value):
    if value is None or isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.datetime):
        return value.date()
    return _dt.date.fromisoformat(str(value))
