"""Alerts, review matching and sessions over made-up events that arrive in waves."""

import datetime as dt
import random

from marketlens.session import fresh_dir
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.streaming import matching, overdue, sessions

day = lambda n, hour=0: dt.datetime(2022, 1, 1) + dt.timedelta(days=n, hours=hour)


def test_clock_alone_raises_alerts_and_late_events_withdraw_them(spark):
    root = fresh_dir(spark, "alerts")
    folders = f"{root}/in", f"{root}/checkpoint", f"{root}/out"
    buy = lambda order, at, due, status="shipped": (order, "purchase", day(at), status, day(due))
    come = lambda order, at: (order, "delivery", day(at), None, None)

    def after(*events):
        spark.createDataFrame(events, overdue.EVENTS).coalesce(1).write.mode("append").parquet(folders[0])
        overdue.run_overdue_alerts(spark, *folders)
        return {tuple(row) for row in overdue.overdue_alerts_table(spark, folders[2]).collect()}

    assert after(buy("a", 0, 40), buy("b", 1, 45), buy("c", 1, 41, "canceled"), buy("d", 2, 80), come("e", 3)) == set()
    # Nothing new of a and b, but time goes on.
    assert after(buy("f", 50, 90)) == {("a", day(40), None), ("b", day(45), None)}
    # b came in time, which is heard of late; a comes after its date; e was due before its delivery.
    assert after(come("b", 45), come("a", 51), buy("e", 0, 2)) == {("a", day(40), day(51)), ("e", day(2), day(3))}
    overdue.run_overdue_alerts(spark, *folders)
    assert overdue.overdue_alerts_table(spark, folders[2]).count() == 2


def test_reviews_match_whichever_side_comes_first(spark):
    root = fresh_dir(spark, "matching")
    folders = [f"{root}/{name}" for name in ("orders", "reviews", "checkpoint", "out")]
    order = lambda name, at: (name, None, "delivered", day(at), None, None, None, day(at))
    review = lambda name, at, row, score=3: (f"r{row}", name, score, None, None, day(0), day(at), row)
    waves = [([order("a", 0), order("b", 1)], [review("a", 90, 1), review("c", 50, 2)]),
             ([order("c", 45), order("d", 300)], [review("b", 92, 3), review("a", 90, 1), review("a", 91, 4), review("d", 310, 5, None)])]
    for orders, reviews in waves:
        spark.createDataFrame(orders, TABLE_SCHEMAS["shop_orders"]).write.mode("append").parquet(folders[0])
        spark.createDataFrame(reviews, TABLE_SCHEMAS["order_reviews"]).write.mode("append").parquet(folders[1])
        matching.run_review_matching(spark, *folders)
    found = {tuple(row) for row in matching.reviewed_orders_table(spark, folders[0], folders[3]).collect()}
    assert found == {("a", 1, 3, 90.0), ("b", None, None, None), ("c", 2, 3, 5.0), ("d", 5, None, 10.0)}


def test_late_events_join_sessions(spark):
    random.seed(7)
    root = fresh_dir(spark, "sessions")
    folders = f"{root}/in", f"{root}/checkpoint", f"{root}/out"
    events = [(n, day(0) + dt.timedelta(minutes=random.choice([n % 9 * 30, random.randrange(4000)])), random.choice([1, 2, None]),
               random.choice(["view", "purchase"]), None, None) for n in range(160)]
    events += [(900, None, 1, "view", None, None), *events[:9]]
    random.shuffle(events)
    for begin in range(0, len(events), 60):
        spark.createDataFrame(events[begin:begin + 60], sessions.EVENTS).coalesce(1).write.mode("append").parquet(folders[0])
        sessions.run_user_sessions(spark, *folders)
    expected = set()
    for user in (1, 2):
        found = []
        for event in sorted({event for event in events if event[2] == user and event[1]}, key=lambda event: event[1]):
            if not found or event[1] - found[-1][-1][1] > dt.timedelta(minutes=30):
                found.append([])
            found[-1].append(event)
        expected |= {(user, each[0][1], each[-1][1], len({event[0] for event in each}), len({event[0] for event in each if event[3] == "purchase"})) for each in found}
    assert {tuple(row) for row in sessions.user_sessions_table(spark, folders[2]).collect()} == expected
