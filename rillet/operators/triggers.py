"""Windows that fire early: after a number of new events or an interval of arrival time.

Per key and event-time window, events are taken in arrival order.  A window
fires (emits its cumulative count) when ``max_count`` events are pending, or
``interval_ms`` of arrival time after the first pending event, and once more
when the watermark passes its end if events are still pending.  Firings clear
the pending count but keep the window's contents, so every emission is
cumulative.  Events that arrive after their window has ended are left out.

The trigger runs as one ordered pass per partition over Arrow batches and keeps
three numbers of the current window.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lateness import ON_TIME, closing, lateness_audit

COLUMNS = ["word", "window_start", "emission", "reason", "fired_at_ms", "count"]
FIRING_SCHEMA = ("word string, window_start bigint, emission int, reason string, "
                 "fired_at_ms bigint, count bigint")

# The trigger travels with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Trigger:
    """Firings ``(reason, fired_at_ms, count)`` of one window."""

    def __init__(self, max_count: int, interval_ms: int) -> None:
        self.max_count, self.interval_ms = max_count, interval_ms
        self.count = self.pending = self.timer = 0

    def _due(self, now: int) -> Iterator[tuple[str, int, int]]:
        if self.pending and self.timer < now:
            self.pending = 0
            yield "interval", self.timer, self.count

    def add(self, arrival: int) -> Iterator[tuple[str, int, int]]:
        """Take the next event."""
        yield from self._due(arrival)
        if not self.pending:
            self.timer = arrival + self.interval_ms
        self.count += 1
        self.pending += 1
        if self.pending == self.max_count:
            self.pending = 0
            yield "count", arrival, self.count

    def end(self, at: int) -> Iterator[tuple[str, int, int]]:
        """Close the window."""
        yield from self._due(at)
        if self.pending:
            yield "end", at, self.count


def early_fire_windows(events: DataFrame, key: str, size_ms: int, max_count: int, interval_ms: int,
                       bound_ms: int, cuts: list[float], horizon_ms: int) -> DataFrame:
    """Firings per key and window: ``word, window_start, emission, reason, fired_at_ms, count``.

    ``events`` have ``seq``, ``event_ms`` and ``arrival_ms``.  The watermark is the greatest
    event time so far minus ``bound_ms``; the end of input, ``horizon_ms``, closes all windows.
    """
    audited = lateness_audit(events, cuts, size_ms, bound_ms, 0)
    after = F.greatest("watermark", F.col("event_ms") - F.lit(bound_ms))
    kept = audited.where(F.col("class") == ON_TIME)
    ends = closing(kept.select("window_start").distinct(),
                   audited.select(after.alias("watermark"), "arrival_ms"), size_ms, "arrival_ms")
    ends = ends.select("window_start", F.coalesce("arrival_ms", F.lit(horizon_ms)).alias("end_ms"))
    ordered = (kept.select(F.col(key).alias("word"), "window_start", "seq", "arrival_ms").join(ends, "window_start")
               .repartition("word", "window_start").sortWithinPartitions("word", "window_start", "seq"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = trigger = None
        emission, end = 0, 0
        for pdf in batches:
            out = []

            def emit(firings):
                nonlocal emission
                for firing in firings:
                    out.append((*current, emission, *firing))
                    emission += 1

            for word, start, arrival, end_ms in zip(pdf["word"], pdf["window_start"], pdf["arrival_ms"], pdf["end_ms"]):
                if (word, start) != current:
                    if trigger:
                        emit(trigger.end(end))
                    current, trigger, emission, end = (word, start), Trigger(max_count, interval_ms), 0, end_ms
                emit(trigger.add(arrival))
            yield pd.DataFrame(out, columns=COLUMNS)
        if trigger:
            last = [(*current, emission + i, *firing) for i, firing in enumerate(trigger.end(end))]
            yield pd.DataFrame(last, columns=COLUMNS)

    return ordered.mapInPandas(run, FIRING_SCHEMA)
