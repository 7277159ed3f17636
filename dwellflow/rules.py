"""Business rules shared by all reports. Times and durations are in seconds."""

from __future__ import annotations

from dataclasses import dataclass

from dwellflow.functions.clock import DAY


@dataclass(frozen=True)
class VisitRule:
    """Parameters for sessionizing sightings into visits.

    A visit is divided into slots of ``slot`` seconds, counted from its first sighting. It ends with
    the first slot in which the device is not detected, and the departure time is set to
    ``back_off`` seconds before the end of that empty slot.
    """

    slot: int = 120
    back_off: int = 60

    def __post_init__(self) -> None:
        if self.slot < 1 or not 0 <= self.back_off <= self.slot:
            raise ValueError(f"need slot >= 1 and 0 <= back_off <= slot, got {self}")

    @classmethod
    def centred(cls, slot: int) -> VisitRule:
        """Create a rule that places the departure at the midpoint of the empty slot."""
        return cls(slot, slot // 2)

    def require_daily_breaks(self) -> None:
        """Raise ``ValueError`` if this rule lets a visit span a full day without a sighting."""
        if 2 * self.slot > DAY:
            raise ValueError(
                f"the slot must not be longer than half a day, got {self.slot}"
            )


@dataclass(frozen=True)
class StayLimits:
    """Stay duration thresholds: at most ``bounce`` is a bounce, and at least ``deep`` is a deep visit."""

    bounce: int = 180
    deep: int = 1200


VISIT_RULE = VisitRule()
STAY_LIMITS = StayLimits()
