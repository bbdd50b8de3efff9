"""Validate run requests and dispatch each to the requested detector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.literals import create_literal_df
from clicksieve.operators import tuning, wire
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS, DetectorSettings, InvalidSettings
from clicksieve.sinks.key_value import WriterFactory
from clicksieve.streaming.detectors import (
    BucketDetector,
    Detector,
    DetectorPaths,
    SlidingDetector,
)

DETECTORS = {"dstream": BucketDetector, "sstream": SlidingDetector}

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_RESULT_SCHEMA = (
    "detector string, profile_id bigint, windows bigint, flagged_windows bigint"
)


class InvalidRequestError(ValueError):
    """A request failed validation. `status` is `bad_count`, `bad_name` or `bad_settings`."""

    def __init__(self, status: str, reason: str) -> None:
        super().__init__(reason)
        self.status = status


@dataclass(frozen=True)
class Request:
    """A validated request to run a detector."""

    detector: type[Detector]
    settings: DetectorSettings

    @classmethod
    def parse(
        cls,
        args: Sequence[str | None] | None,
        limits: Mapping[str, int | None] | None = None,
        settings: DetectorSettings = DEFAULTS,
    ) -> Request:
        """Parse `args` as a single detector name, ignoring case and padding.

        `limits` overrides the rule limits in `settings`.
        """
        if args is None or len(args) != 1:
            raise InvalidRequestError(
                "bad_count", "give exactly one argument, the detector's name"
            )
        detector = DETECTORS.get((args[0] or "").lower().strip(_TRIM_CHARS))
        if detector is None:
            raise InvalidRequestError(
                "bad_name", f"{args[0]!r} is none of {', '.join(DETECTORS)}"
            )
        try:
            validated_limits = replace(settings.limits, **(limits or {}))
        except InvalidSettings as error:
            raise InvalidRequestError("bad_settings", str(error)) from error
        return cls(detector, replace(settings, limits=validated_limits))

    def run(
        self,
        raw_stream: DataFrame,
        paths: DetectorPaths,
        every: timedelta | None = None,
        decode: wire.Decoder = wire.decode_records,
        store: WriterFactory | None = None,
    ) -> None:
        """Run the detector on a stream, await termination and propagate any failure."""
        self.detector(raw_stream.sparkSession, paths, self.settings, decode, store).run(
            raw_stream, every=every
        )


def run_requests(
    requests: DataFrame,
    profiles: DataFrame,
    events: DataFrame,
    settings: DetectorSettings = DEFAULTS,
) -> DataFrame:
    """Run queued requests on stored events and return each request's `status` and counts.

    A request has `request_id`, `args` and the `profile_id` of its limits. Invalid requests are
    not run. Valid requests share one pass over the events per requested detector, and each
    profile in use is evaluated once. Validation matches `Request.parse`.
    """
    name = F.btrim(F.lower(F.get("args", 0)), F.lit(_TRIM_CHARS))
    status = (
        F.when(~F.array_size("args").eqNullSafe(1), "bad_count")
        .when(~name.isin(*DETECTORS).eqNullSafe(True), "bad_name")
        .when(F.exists(F.array(*tuning.LIMIT_NAMES), F.isnull), "bad_settings")
        .otherwise("ok")
    )
    queue = requests.join(profiles, "profile_id", "left").withColumn("status", status)
    selected_detector = F.when(F.col("status") == "ok", name)
    queue = materialize(queue.withColumn("detector", selected_detector), "queue")

    results = create_literal_df(events.sparkSession, [], _RESULT_SCHEMA)
    for detector_name, detector in DETECTORS.items():
        used_profiles = queue.filter(F.col("detector") == detector_name).select(
            *profiles.columns
        )
        if limits := list(tuning.iter_complete_profiles(used_profiles.distinct())):
            counts = tuning.count_flags(detector.count(events, settings), limits)
            results = results.unionByName(
                counts.withColumn("detector", F.lit(detector_name))
            )
    joined = queue.join(
        materialize(results, "outcomes"), ["detector", "profile_id"], "left"
    )
    return joined.select("request_id", "status", "windows", "flagged_windows")
