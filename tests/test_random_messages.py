"""Randomised messages (made up by Hypothesis) against a direct computation."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows_of
from tests.helpers import BASE_TIME, epoch, message, messages_df, station
from veloflux.operators import occupancy, snapshots, status

ids = st.sampled_from(["1", "2", "02", " 1"])
cities = st.sampled_from(["lyon", "paris"])
counts = st.one_of(st.none(), st.integers(0, 40), st.just("8"))
times = st.one_of(st.integers(0, 3 * 3600).map(lambda s: epoch(BASE_TIME) + s),
                  st.just("junk"), st.none())
elements = st.builds(lambda i, b, c, t: station(i, b, c, t), ids, counts, counts, times)
bodies = st.tuples(cities, st.lists(elements, max_size=4), st.booleans())


def expected(batch):
    readings = []
    seen = set()
    for offset, (city, stations, _) in enumerate(batch):
        if offset in seen:
            continue
        seen.add(offset)
        for pos, e in enumerate(stations):
            b = e["num_bikes_available"] if isinstance(e["num_bikes_available"], int) else None
            c = e["capacity"] if isinstance(e["capacity"], int) else None
            t = e["last_reported"]
            t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t) if isinstance(t, int) else None
            readings.append((offset, pos, city, e["station_id"], b, c, t))
    hours = defaultdict(list)
    latest = {}
    for offset, pos, city, sid, b, c, t in readings:
        if t is not None:
            hours[(city, sid, t.replace(minute=0, second=0))].append((b, c))
        if (city, sid) not in latest or (offset, pos) > latest[(city, sid)][0]:
            latest[(city, sid)] = ((offset, pos), (city, sid, t, b, c))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    hourly = [(k[0], k[1], k[2], mean([b for b, _ in v]), mean([c for _, c in v])) for k, v in hours.items()]
    return hourly, [v for _, v in latest.values()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=5))
def test_random_messages_with_copies(spark, batch):
    rows = []
    for offset, (city, stations, copied) in enumerate(batch):
        rows.append(message(0, offset, city, stations))
        if copied:
            rows.append(message(0, offset, city, stations))
    df = messages_df(spark, rows)
    hourly, latest = expected(batch)
    assert_same_rows(rows_of(occupancy.hourly_availability(snapshots.snapshot_readings(df))), hourly)
    assert_same_rows(rows_of(status.latest_status(snapshots.snapshot_readings(df, dedupe=False))), latest)
