"""Time until posts are closed against a walk over all posts."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from labelscope.plans.post_lifetimes import posts_time_to_close, time_to_close


def expected(posts):
    day = lambda t: t.date().toordinal()
    end = max(day(t) for p in posts for t in (p[2], p[3]) if t)
    ends = {True: [], False: []}
    for p in posts:
        prior = any(o[0] != p[0] and o[1] == p[1] and o[3] and o[3] < p[2] for o in posts)
        if p[4] == "open":
            ends[prior].append((end - day(p[2]), False))
        elif p[3] and day(p[3]) >= day(p[2]):
            ends[prior].append((day(p[3]) - day(p[2]), True))
    found = {}
    for prior, lives in ends.items():
        share = 1.0
        for d in sorted({d for d, closed in lives if closed}):
            at_risk, closed = sum(x >= d for x, _ in lives), lives.count((d, True))
            share *= 1 - closed / at_risk
            found[prior, d] = (at_risk, closed, pytest.approx(share))
    return found


def test_against_all_posts(spark):
    # Posts made up for the test: some closed before they were created, some open ones with a closing date.
    rng = random.Random(4)
    start = datetime(2013, 1, 1, tzinfo=timezone.utc)
    posts = []
    for i in range(300):
        created = start + timedelta(minutes=rng.randrange(60 * 24 * 40))
        closed = created + timedelta(hours=rng.randrange(-30, 400)) if rng.random() < 0.6 else None
        posts.append((i, rng.randrange(120), created, closed, rng.choice(["open", "open", "off topic", None])))
    rows = spark.createDataFrame(posts, "post_id long, owner_id long, created_ts timestamp, closed_ts timestamp, status string")
    found = {(r.prior_closed, r.day): tuple(r)[2:] for r in time_to_close(rows).collect()}
    assert found == expected(posts)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_posts(spark, request, folder):
    rows = posts_time_to_close(spark, request.getfixturevalue(folder)).toPandas()
    assert len(rows) and not rows.duplicated(["prior_closed", "day"]).any()
    assert (rows["at_risk"] >= rows["closed"]).all() and rows["open_share"].between(0, 1).all()
