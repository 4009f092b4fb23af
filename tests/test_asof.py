"""The bucketed as-of join against a brute-force scan of all candidate versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from daybatch.operators.asof import asof_latest


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    # Made-up rows: key 1 is hot; times straddle bucket edges; some keys and times are NULL;
    # versions tie on time and are told apart by their second field.
    versions = []
    for i in range(400):
        key = 1 if i % 3 else rnd.choice([2, 3, 4, None])
        t = rnd.choice([None] + list(range(0, 20000, 7))) if i % 17 == 0 else rnd.randrange(0, 20000)
        versions.append((key, t, rnd.randrange(0, 5), f"v{i}"))
    lefts = []
    for i in range(600):
        key = 1 if i % 2 else rnd.choice([2, 3, 5, None])
        t = rnd.choice([v[1] for v in versions if v[1] is not None]) if i % 5 == 0 else rnd.randrange(-100, 21000)
        lefts.append((i, key, t if i % 23 else None))
    left = spark.createDataFrame(lefts, "id int, k int, t int")
    right = spark.createDataFrame(versions, "k int, rt int, tie int, payload string")
    got = asof_latest(left, right, "id", ["k"], "t", "rt",
                      F.struct(F.col("rt"), F.col("tie"), F.col("payload")), bucket_seconds=1000, match_name="m")
    result = {r["id"]: (None if r["m"] is None else tuple(r["m"])) for r in got.collect()}
    for i, key, t in lefts:
        cands = [(rt, tie, p) for k, rt, tie, p in versions if key is not None and t is not None
                 and k == key and rt is not None and rt <= t]
        assert result[i] == (max(cands) if cands else None), i
