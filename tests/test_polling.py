"""The polling schedule, and a poller that is interrupted, with made-up replies."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from streamloom.sources.polling import Schedule
from streamloom.sources.topics import read_topic

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEDULE = Schedule(((7, 60), (8, 30), (9, 0)), START, 300)


def test_every_request_has_its_moment():
    assert [(r[1], r[2], int((r[3] - START).total_seconds())) for r in map(SCHEDULE.request, range(5))] == [
        (1, 7, 0), (1, 8, 60), (1, 9, 90), (2, 7, 390), (2, 8, 450)]
    for number in range(50):
        moment = SCHEDULE.request(number)[3]
        assert SCHEDULE.due(moment) == number + 1 and SCHEDULE.due(moment - timedelta(seconds=1)) == number
    assert Schedule((), START).due(START) == 0
