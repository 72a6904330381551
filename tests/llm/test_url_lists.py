"""Captures judged by dated lists, against a plain scan of all entries."""

import random
from datetime import datetime, timedelta

from cartpulse.llm.url_lists import judge_captures

DAY = datetime(2024, 1, 1)
CAPTURES = "id int, url string, fetched_at timestamp, action string"
ENTRIES = "domain string, action string, listed_at timestamp, id int"


def verdict(host: str | None, at: datetime | None, entries: list[tuple]) -> tuple:
    if host is None or at is None:
        return None, False
    parts = host.split(".")
    for i in range(len(parts)):
        domain = ".".join(parts[i:])
        dated = [(t, ["remove", "block", "allow"].index(a), a) for d, a, t, _ in entries if d == domain and t is not None and t <= at]
        if dated and max(dated)[2] != "remove":
            return domain, max(dated)[2] == "block"
    return None, False


def test_captures_against_all_entries(spark):
    rng = random.Random(6)
    hosts = ["a.com", "x.a.com", "y.x.a.com", "b.com", "www.b.com", "aa.com"]
    day = lambda: DAY + timedelta(days=rng.randrange(9))
    entries = [(rng.choice(hosts), rng.choice(["block", "block", "allow", "remove"]), day(), 1) for _ in range(40)] + [(None, "block", DAY, 1), ("a.com", "block", None, 1), ("com.", "other", DAY, 1)]
    entries += entries[:3]
    captures = [(i, rng.choice(["http://{}/p", "HTTPS://u:p@{}:80?q", "//{}.#x"]).format(rng.choice(hosts)), day(), "clash") for i in range(400)]
    captures += [(400, None, DAY, None), (401, "mailto:x", DAY, None), (402, "http://a.com", None, None)]
    got = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(got) == len(captures)
    plain = lambda url: next((h for h in sorted(hosts, key=len, reverse=True) if url and h in url), None)
    for r in got:
        assert (r.matched_domain, r.blocked) == verdict(plain(r.url), r.fetched_at, entries), r


def test_no_entries_and_no_captures(spark):
    captures, entries = spark.createDataFrame([(1, "http://a.com", DAY, None)], CAPTURES), spark.createDataFrame([], ENTRIES)
    assert [r.blocked for r in judge_captures(captures, entries).collect()] == [False]
    assert judge_captures(captures.limit(0), entries).count() == 0
