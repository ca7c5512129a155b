"""Visits over events that arrive late, repeatedly and with stops in between."""

import datetime as dt
import random

from lotline.streaming.visits import read_visits, start_user_visits

SCHEMA = "event_id bigint, ts timestamp, user_id bigint"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def stream(spark, folder, arrivals):
    landing, out, checkpoint = (str(folder / name) for name in ("landing", "out", "checkpoint"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in arrivals:
        rows = [(event, None if minute is None else START + dt.timedelta(minutes=minute), user) for event, minute, user in rows]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_user_visits(spark, landing, schema, out, checkpoint).awaitTermination()
    rows = read_visits(spark, out).selectExpr("user_id", "unix_seconds(started_at) AS a", "unix_seconds(ended_at) AS b", "events").collect()
    return sorted((r.user_id, (r.a - START.timestamp()) / 60, (r.b - START.timestamp()) / 60, r.events) for r in rows)


def visits_of(rows):
    """Brute force: each user's events in order, cut at gaps of 30 minutes or more."""
    found = []
    for user in {user for _, minute, user in rows if user is not None and minute is not None}:
        run = []
        for minute, event in sorted((m, e) for e, m, u in rows if u == user and m is not None) + [(float("inf"), 0)]:
            if run and minute - run[-1][0] >= 30:
                found.append((user, run[0][0], run[-1][0], len({e for _, e in run})))
                run = []
            run.append((minute, event))
    return sorted(found)


def test_late_events_open_extend_and_join_visits(spark, tmp_path):
    arrivals = [
        [(1, 0, 7), (2, 29, 7), (3, 59, 7), (4, 100, 7), (5, None, 7), (6, 5, None)],
        [(7, 80, 7), (3, 59, 7), (8, 5000, 7)],      # joins the second and third visit, repeats an event
        [(9, -20, 7), (10, 2000, 7), (2, 29, 7)],    # starts the first visit earlier, opens one between stored ones
        [(5, None, 7)],                              # nothing to add
        [(11, 45, 7)],                               # joins all of the first day
    ]
    assert stream(spark, tmp_path, arrivals) == [(7, -20, 100, 7), (7, 2000, 2000, 1), (7, 5000, 5000, 1)]


def test_any_order_of_arrival_gives_the_same_visits(spark, tmp_path):
    draw = random.Random(5)
    rows = [(draw.randrange(150), draw.randrange(0, 4000, 5), draw.choice([1, 1, 1, 2, 3])) for _ in range(240)]
    assert stream(spark, tmp_path, [rows[at:at + 60] for at in range(0, 240, 60)]) == visits_of(rows)
