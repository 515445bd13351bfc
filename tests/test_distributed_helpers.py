"""The skew-safe helpers agree with plain windows, including on a hot group."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from revflow.functions.dates import hour_index
from revflow.functions.frames import next_in_group, rank_in_group


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        group = "HOT" if rnd.random() < 0.4 else f"G{rnd.randrange(50)}"
        at = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20))
        rows.append((group, f"E{i:05d}", at))
    # Same instant twice in the hot group: ties are broken by id.
    rows.append(("HOT", "E99998", base))
    rows.append(("HOT", "E99997", base))
    return spark.createDataFrame(rows, "g string, id string, at timestamp_ntz")


def test_rank_in_group_matches_row_number(spark):
    df = _events(spark)
    ours = rank_in_group(df, ["g"], [F.col("at").asc(), F.col("id").asc()], hour_index("at"), "r")
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("at", "id")))
    a = sorted((r.g, r.id, r.r) for r in ours.select("g", "id", "r").collect())
    b = sorted((r.g, r.id, r.r) for r in plain.select("g", "id", "r").collect())
    assert a == b


def test_next_in_group_matches_lead(spark):
    df = _events(spark)
    ours = next_in_group(df, ["g"], ["at", "id"], hour_index("at"), ["at", "id"])
    plain = df.withColumns({
        "next_at": F.lead("at").over(Window.partitionBy("g").orderBy("at", "id")),
        "next_id": F.lead("id").over(Window.partitionBy("g").orderBy("at", "id")),
    })
    a = sorted(tuple(r) for r in ours.select("id", "next_at", "next_id").collect())
    b = sorted(tuple(r) for r in plain.select("id", "next_at", "next_id").collect())
    assert a == b
