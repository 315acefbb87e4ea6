"""Sliding-window arithmetic for checking whether two timestamps share a window without exploding rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.settings import Settings


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows ``[start, start + size)`` starting at every multiple of ``slide``. Times are epoch seconds.

    Timestamps less than ``size`` apart do not always share a window. With 5-second windows sliding by 2, a gap
    of 4 seconds fits in a window only when the earlier timestamp is even.
    """

    size: int
    slide: int

    @classmethod
    def of(cls, settings: Settings) -> SlidingWindows:
        return cls(settings.window_seconds, settings.slide_seconds)

    def last_start(self, epoch_seconds: Column) -> Column:
        return epoch_seconds - F.pmod(epoch_seconds, self.slide)

    def first_start(self, epoch_seconds: Column) -> Column:
        return self.last_start(epoch_seconds - self.size) + self.slide

    def last_end(self, epoch_seconds: Column) -> Column:
        return self.last_start(epoch_seconds) + self.size

    def starts(self, epoch_seconds: Column) -> Column:
        """Return the start times of all windows that contain the timestamp."""
        return F.sequence(
            self.first_start(epoch_seconds),
            self.last_start(epoch_seconds),
            F.lit(self.slide),
        )

    def share(self, left_time: Column, right_time: Column) -> Column:
        return self.last_end(F.least(left_time, right_time)) > F.greatest(
            left_time, right_time
        )

    def first_shared(self, left_time: Column, right_time: Column) -> Column:
        """Return the start of the earliest window containing both timestamps, assuming they share one."""
        return self.first_start(F.greatest(left_time, right_time))

    def shared_starts(self, left_time: Column, right_time: Column) -> Column:
        """Return the start times of all windows containing both timestamps, assuming they share at least one."""
        last_shared_start = self.last_start(F.least(left_time, right_time))
        return F.sequence(
            self.first_shared(left_time, right_time),
            last_shared_start,
            F.lit(self.slide),
        )
