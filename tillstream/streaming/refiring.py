"""Join windows that fire when they close, and again whenever a micro-batch adds late payments."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tillstream.frames import union_all
from tillstream.functions.windows import SlidingWindows
from tillstream.operators.watermarks import (
    EVENT_TIME_SHIFT_SECONDS,
    with_event_time_watermark,
)
from tillstream.operators.window_join import deduplicate_payments
from tillstream.settings import DEFAULTS, Settings
from tillstream.shipping import ship_package
from tillstream.sinks.output import Output
from tillstream.sources.tables import CHANGE_FEEDS
from tillstream.streaming.feeds import open_payments
from tillstream.streaming.handover import StageQueue
from tillstream.streaming.runner import Stage, run

__all__ = ["window_refire_stream"]

_FIRING_SCHEMA = (
    "start long, order_id string, firing_no long, record array<long>, id array<string>"
)
_FiringRow = Row("start", "order_id", "firing_no", "record", "id")

# Each state key costs a dozen Python-to-JVM calls, so many windows share one key. Checkpointed state keys depend on
# these two values.
_SPAN_SECONDS = 600
_NUM_SHARDS = 8


class _Payment(NamedTuple):
    """A payment and the start times of its first and last assigned windows. A header has no ``sub_order_id``."""

    record_id: int
    order_id: str
    sub_order_id: str | None
    second: int
    first_start: int
    last_start: int


# Payments grouped by (window start, order ID).
_Windows = dict[tuple[int, str], list[_Payment]]


def window_refire_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append an order's join window to the ``firings`` log when it closes, and re-emit it in full on late data.

    A window closes and emits firing 0 once both feeds have a payment at or after its end. For the next
    ``lateness_seconds``, each micro-batch that adds a payment triggers another firing; then the window is evicted.
    A firing has one row per header/line pair. Duplicate payments are ignored. Returns the log.
    """
    ship_package(spark)
    out = Output(spark, output)
    payments = open_payments(source, out, settings, *CHANGE_FEEDS)
    payments = payments.select(
        "topic", "record_id", "order_id", "sub_order_id", "modified_at"
    )
    payments_queue = StageQueue(out, "window_payments", payments.schema)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_queue.append(deduplicate_payments(batch_df), batch_id)

    pairs = _join_with_refiring(payments_queue.stream(), settings)
    firings_log = out.log("firings", pairs.schema)
    run(
        out,
        settings,
        Stage("window_payments", payments, deduplicate_batch, writes=payments_queue),
        Stage("firings", pairs, firings_log.append, reads=payments_queue),
    )
    return firings_log.read()


def _join_with_refiring(payments: DataFrame, settings: Settings) -> DataFrame:
    watermark_delay = settings.lateness_seconds + settings.window_seconds
    event_second = F.unix_seconds("modified_at")
    feeds = [
        with_event_time_watermark(
            payments.where(F.col("topic") == topic), "modified_at", watermark_delay
        )
        for topic in CHANGE_FEEDS
    ]
    span_ends = F.transform(
        SlidingWindows.of(settings).starts(event_second),
        lambda start: start + F.pmod(-start, _SPAN_SECONDS),
    )
    span_end = F.explode(F.array_distinct(span_ends)).alias("start")
    shard = F.pmod(F.xxhash64("order_id"), _NUM_SHARDS)
    return (
        union_all(feeds)
        .select(
            span_end,
            shard.alias("shard"),
            "record_id",
            "order_id",
            "sub_order_id",
            event_second.alias("second"),
        )
        .groupBy("start", "shard")
        .transformWithState(
            _RefiringWindowProcessor(settings), _FIRING_SCHEMA, "append", "eventTime"
        )
        .withColumn("payments", F.arrays_zip("record", "id"))
        .withColumn(
            "header",
            F.explode(F.filter("payments", lambda payment: payment["id"].isNull())),
        )
        .selectExpr(
            "timestamp_seconds(start) AS window_start",
            "order_id",
            "firing_no",
            "if(firing_no = 0, 'on_time', 'late') AS cause",
            "header.record AS header_record_id",
            "inline(filter(payments, payment -> payment.id IS NOT NULL)) AS (line_record_id, sub_order_id)",
        )
    )


class _RefiringWindowProcessor(StatefulProcessor):
    """Process one order shard's windows that start within one span. The key's ``start`` is the span's inclusive end.

    Open windows fire on a timer set to their earliest close time. A closed window fires as soon as it gets a new
    payment. ``payments`` stores one JSON list per micro-batch, and ``late_firings`` stores one entry per update to a
    closed window.

    The watermark lags the feeds by the allowed lateness plus one window length. A window therefore expires when the
    watermark reaches its start, and closes ``lateness_seconds`` earlier. State is cleared when the span's last window
    expires.
    """

    def __init__(self, settings: Settings):
        self.size = settings.window_seconds
        self.slide = settings.slide_seconds
        self.lateness = settings.lateness_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.payments = handle.getListState("payments", "delivered string")
        self.late_firings = handle.getListState(
            "late_firings", "start long, order_id string"
        )
        self.fired_up_to = handle.getValueState("fired_up_to", "start long")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        expired_up_to, closed_up_to = self._clock(timerValues)
        buffered_payments = self._held()
        new_payments = self._unknown(
            rows, buffered_payments, max(expired_up_to, key[0] - _SPAN_SECONDS), key[0]
        )
        if not new_payments:
            return
        self.payments.appendValue((json.dumps(new_payments),))
        self._await_close(new_payments, closed_up_to)
        if late_windows := self._windows(new_payments, expired_up_to, closed_up_to):
            self.late_firings.appendList(list(late_windows))
            firing_counts = Counter(map(tuple, self.late_firings.get()))
            windows = self._windows(
                buffered_payments + new_payments, expired_up_to, closed_up_to
            )
            yield from _emit_firings(
                {window: windows[window] for window in late_windows}, firing_counts
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        expired_up_to, closed_up_to = self._clock(timerValues)
        buffered_payments = self._held()
        [fired_up_to] = self.fired_up_to.get() or [key[0] - _SPAN_SECONDS]
        due_windows = self._windows(buffered_payments, fired_up_to, closed_up_to)
        for window in self.late_firings.get():
            due_windows.pop(tuple(window), None)
        yield from _emit_firings(due_windows, Counter())
        if expired_up_to < key[0]:
            self.fired_up_to.update((closed_up_to,))
            self._await_close(buffered_payments, closed_up_to)
            self._wake_at(key[0])
        else:
            for state in (self.payments, self.late_firings, self.fired_up_to):
                state.clear()

    def _clock(self, timer_values: TimerValues) -> tuple[int, int]:
        """Return the inclusive start-time cutoffs for expired windows and for closed windows."""
        expired_up_to = (
            timer_values.getCurrentWatermarkInMs() // 1000 - EVENT_TIME_SHIFT_SECONDS
        )
        return expired_up_to, expired_up_to + self.lateness

    def _wake_at(self, epoch_second: int) -> None:
        self.handle.registerTimer((epoch_second + EVENT_TIME_SHIFT_SECONDS) * 1000)

    def _await_close(self, payments: list[_Payment], closed_up_to: int) -> None:
        if window_starts := [
            payment.first_start
            for payment in payments
            if payment.last_start > closed_up_to
        ]:
            self._wake_at(
                max(min(window_starts), self._start_after(closed_up_to)) - self.lateness
            )

    def _start_after(self, epoch_second: int) -> int:
        return epoch_second - epoch_second % self.slide + self.slide

    def _held(self) -> list[_Payment]:
        return [
            _Payment(*fields)
            for (batch_json,) in self.payments.get()
            for fields in json.loads(batch_json)
        ]

    def _unknown(
        self,
        rows: Iterator[Row],
        buffered_payments: list[_Payment],
        after: int,
        up_to: int,
    ) -> list[_Payment]:
        """Return the first record of each payment not yet in state that has a window starting in ``(after, up_to]``."""
        seen_keys = {
            (payment.order_id, payment.sub_order_id, payment.second)
            for payment in buffered_payments
        }
        new_payments = []
        for *_, record_id, order_id, sub_order_id, event_second in sorted(
            rows, key=lambda row: row.record_id
        ):
            first_start = self._start_after(max(event_second - self.size, after))
            last_start = self._start_after(min(event_second, up_to)) - self.slide
            if (
                first_start <= last_start
                and (payment_key := (order_id, sub_order_id, event_second))
                not in seen_keys
            ):
                seen_keys.add(payment_key)
                new_payments.append(
                    _Payment(record_id, *payment_key, first_start, last_start)
                )
        return new_payments

    def _windows(self, payments: list[_Payment], after: int, up_to: int) -> _Windows:
        """Group payments by window start and order ID, for windows starting in ``(after, up_to]``."""
        windows = defaultdict(list)
        first_start = self._start_after(after)
        for payment in payments:
            for start in range(
                max(payment.first_start, first_start),
                min(payment.last_start, up_to) + 1,
                self.slide,
            ):
                windows[start, payment.order_id].append(payment)
        return windows


def _emit_firings(windows: _Windows, firing_counts: Counter) -> Iterator[Row]:
    """Yield one row for each window that contains both a header and a line."""
    for window, payments in windows.items():
        sub_order_ids = [payment.sub_order_id for payment in payments]
        if 0 < sub_order_ids.count(None) < len(sub_order_ids):
            yield _FiringRow(
                *window,
                firing_counts[window],
                [payment.record_id for payment in payments],
                sub_order_ids,
            )
