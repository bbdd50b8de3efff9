"""Typed settings. Each class validates its values on construction, before any Spark work starts."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from datetime import timedelta

_SECOND = timedelta(seconds=1)


class InvalidSettings(ValueError):
    """A setting is missing, of the wrong type or out of range."""


def _require_seconds(name: str, span: object, minimum: int) -> None:
    if not isinstance(span, timedelta) or span % _SECOND or span < minimum * _SECOND:
        raise InvalidSettings(
            f"{name} must be {minimum} or more whole seconds, not {span!r}"
        )


@dataclass(frozen=True)
class RuleLimits:
    """Rule thresholds per IP address and window. A rule fires strictly above its threshold."""

    event_rate: int = 1000
    click_view_rate: int = 3
    categories_rate: int = 5

    def __post_init__(self) -> None:
        for name, limit in asdict(self).items():
            if type(limit) is not int:
                raise InvalidSettings(f"{name} must be an integer, not {limit!r}")


@dataclass(frozen=True)
class WindowShape:
    """Half-open, epoch-aligned windows of `length` that start every `slide`."""

    length: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        _require_seconds("length", self.length, 1)
        _require_seconds("slide", self.slide, 1)
        if self.slide > self.length:
            raise InvalidSettings("a slide longer than the window would skip events")

    @classmethod
    def of_minutes(cls, length: int, slide: int) -> WindowShape:
        return cls(timedelta(minutes=length), timedelta(minutes=slide))

    @property
    def pane(self) -> timedelta:
        """The pane duration: the GCD of `length` and `slide`, so windows consist of whole panes."""
        return math.gcd(self.length // _SECOND, self.slide // _SECOND) * _SECOND


@dataclass(frozen=True)
class DetectorSettings:
    """All settings that affect a detector's results.

    Attributes:
        limits: The three rule thresholds.
        window: Window length and slide for the sliding detector.
        allowed_delay: How long a window stays open after event time has passed its end.
        max_clock_lead: If set, the sliding detector quarantines events timestamped more than
            this after their arrival. Otherwise one such event closes windows early for all IPs.
        bucket_minutes: Size of the bucket detector's hour-aligned buckets.
        idle_gap: Inactivity timeout after which a bucket total or a visit is closed.
        receipt_delay: How far records may be out of `received_at` order, for instance because
            one topic partition lags behind the others.
        clock_tolerance: Maximum difference between event time and arrival time. Jobs that update
            open results ignore events beyond it, which lets them evict old state.
        registry_name: Name of the set that stores all summaries.
        registry_ttl: TTL of that set, reset on each addition.
        lookup_name: Name of the set of flagged summaries, and the prefix of lookup keys.
        lookup_ttl: TTL of a lookup entry or of the flagged set.
        prefix_keys: If false, a lookup key is the IP address with no prefix.
        preview: Print the first ten rows of each batch, untruncated.
        query_name: Name of the streaming query that reads a job's input, as shown in monitoring.
            Defaults to the job type plus a suffix that identifies its checkpoint.
        topic_name: The topic that events are published to and read from.
    """

    limits: RuleLimits = RuleLimits()
    window: WindowShape = WindowShape()
    allowed_delay: timedelta = timedelta(seconds=10)
    max_clock_lead: timedelta | None = None
    bucket_minutes: int = 10
    idle_gap: timedelta = timedelta(minutes=10)
    receipt_delay: timedelta = timedelta(0)
    clock_tolerance: timedelta = timedelta(hours=1)
    registry_name: str = "logs"
    registry_ttl: timedelta = timedelta(seconds=10)
    lookup_name: str = "bots"
    lookup_ttl: timedelta = timedelta(seconds=10)
    prefix_keys: bool = True
    preview: bool = False
    query_name: str | None = None
    topic_name: str = "events-standalone-line"

    def __post_init__(self) -> None:
        if not isinstance(self.limits, RuleLimits) or not isinstance(
            self.window, WindowShape
        ):
            raise InvalidSettings("limits must be RuleLimits, and window a WindowShape")
        for name in ("allowed_delay", "receipt_delay", "clock_tolerance"):
            _require_seconds(name, getattr(self, name), 0)
        for name in ("idle_gap", "registry_ttl", "lookup_ttl"):
            _require_seconds(name, getattr(self, name), 1)
        if self.max_clock_lead is not None:
            _require_seconds("max_clock_lead", self.max_clock_lead, 0)
        if type(self.bucket_minutes) is not int or not 1 <= self.bucket_minutes <= 60:
            raise InvalidSettings(
                f"bucket_minutes must be 1 to 60, not {self.bucket_minutes!r}"
            )
        if (
            not self.registry_name
            or not self.lookup_name
            or self.registry_name == self.lookup_name
        ):
            raise InvalidSettings(
                "registry_name and lookup_name must be two different names"
            )
        if self.query_name == "" or not self.topic_name:
            raise InvalidSettings("query_name and topic_name must not be empty")

    @property
    def key_prefix(self) -> str | None:
        """The prefix before `_<ip>` in lookup keys, or None if keys are unprefixed."""
        return self.lookup_name if self.prefix_keys else None

    @property
    def revision_span(self) -> timedelta:
        """How far an accepted event can lag behind the maximum event time seen so far.

        The tolerance counts twice: that maximum may be skewed ahead, and the event behind.
        """
        return 2 * self.clock_tolerance + self.receipt_delay + _SECOND


DEFAULTS = DetectorSettings()
