"""A polling schedule as a stream: one row for each request when it is due.

Places are asked in turn, sweep after sweep. Each request is followed by its place's
waiting time, each sweep by a pause. So the n-th request has a fixed moment, and the
stream's offset is simply the number of requests made: a restart goes on with the next
one, and requests that came due in the meantime are made up for.

The source makes no request itself; ``streaming.polling`` does.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

REQUESTS = "request bigint, sweep bigint, city_id int, due_at timestamp"
REQUESTS_PER_TASK = 10_000


@dataclass(frozen=True)
class Schedule:
    """``places`` are (id, seconds to wait after its request), in the order of a sweep."""

    places: tuple[tuple[int, int], ...]
    start: datetime
    pause: int = 300

    @cached_property
    def moments(self) -> list[int]:
        """Seconds from the start of a sweep to each of its requests, and to the next sweep."""
        waits = list(accumulate((w for _, w in self.places), initial=0))
        return [*waits[:-1], waits[-1] + self.pause]

    def request(self, number: int) -> tuple[int, int, int, datetime]:
        """One row of the stream; requests are numbered from 0, sweeps from 1."""
        sweep, place = divmod(number, len(self.places))
        return number, sweep + 1, self.places[place][0], self.start + timedelta(seconds=sweep * self.moments[-1] + self.moments[place])

    def due(self, moment: datetime) -> int:
        """How many requests are due at a moment."""
        if not self.places or moment < self.start:
            return 0
        sweeps, rest = divmod((moment - self.start).total_seconds(), self.moments[-1])
        return int(sweeps) * len(self.places) + bisect_right(self.moments[:-1], rest)


class _Requests(DataSourceStreamReader):
    def __init__(self, schedule: Schedule, until: datetime | None):
        self.schedule, self.until = schedule, until

    def initialOffset(self) -> dict:
        return {"request": 0}

    def latestOffset(self) -> dict:
        now = datetime.now(timezone.utc)
        return {"request": self.schedule.due(self.until if self.until else now)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        first, last = start["request"], end["request"]
        return [InputPartition((k, min(k + REQUESTS_PER_TASK, last))) for k in range(first, last, REQUESTS_PER_TASK)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for number in range(*partition.value):
            yield self.schedule.request(number)


class PollingSource(DataSource):
    """The Spark data source behind ``due_requests``."""

    @classmethod
    def name(cls) -> str:
        return "polling_schedule"

    def schema(self) -> str:
        return REQUESTS

    def streamReader(self, schema) -> DataSourceStreamReader:
        places = tuple(map(tuple, json.loads(self.options["places"])))
        until = self.options.get("until")
        return _Requests(Schedule(places, datetime.fromisoformat(self.options["start"]), int(self.options["pause"])),
                         datetime.fromisoformat(until) if until else None)


def due_requests(spark: SparkSession, schedule: Schedule, until: datetime | None = None) -> DataFrame:
    """The requests of a schedule as a stream; with ``until`` as they are due at that moment instead of now."""
    spark.dataSource.register(PollingSource)
    reader = spark.readStream.format("polling_schedule").option("places", json.dumps(schedule.places))
    reader = reader.option("start", schedule.start.isoformat()).option("pause", str(schedule.pause))
    return (reader.option("until", until.isoformat()) if until else reader).load()
