"""Sessions as a Python table function over rows in order."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.functions import udtf

# Executors run this function without this package installed: ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SessionPieces:
    """Cuts a user's events, which come in order of ``ts``, wherever none came for some minutes."""

    def __init__(self):
        self.open: list | None = None

    def eval(self, event: Row, gap_minutes: int) -> Iterator[tuple[int, datetime, datetime, int, int]]:
        if self.open and event["ts"] - self.open[2] > timedelta(minutes=gap_minutes):
            yield tuple(self.open)
            self.open = None
        if self.open is None:
            self.open = [event["user_id"], event["ts"], event["ts"], 0, 0]
        self.open[2] = event["ts"]
        self.open[3] += 1
        self.open[4] += bool(event["purchase"])

    def terminate(self) -> Iterator[tuple[int, datetime, datetime, int, int]]:
        if self.open:
            yield tuple(self.open)


def session_pieces():
    """The table function; its input is partitioned by ``user_id`` and more, and ordered by ``ts``."""
    return udtf(SessionPieces, returnType="user_id bigint, started timestamp_ntz, ended timestamp_ntz, events bigint, purchases bigint")
