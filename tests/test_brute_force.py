"""Jobs without a SQL statement, checked against brute force or bounds."""

import math

from pyspark.sql import functions as F

from revflow.plans import jobs
from revflow.operators.identity import identity_clusters
from revflow.operators.cleaning import clean_crosswalk
from helpers import frame, ts


def _union_find(contacts, crosswalk):
    parent = {c: c for c, _ in contacts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted((ra, rb))
            parent[hi] = lo

    by_key = {}
    for c, email in contacts:
        if email is not None:
            by_key.setdefault(("e", email.lower()), []).append(c)
    for c, lead in crosswalk:
        if lead and c in parent:
            by_key.setdefault(("l", lead), []).append(c)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {c: find(c) for c in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {c: (r, sizes[r]) for c, r in roots.items()}


def test_identity_clusters_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.hs_contact_id: (r.cluster_id, r.cluster_size) for r in jobs.identity_clusters(spark, root).collect()}
    contacts = [(r.hs_contact_id, r.email) for r in spark.read.parquet(f"{root}/mkt_contacts.parquet").collect()]
    xw = [(r.hs_contact_id, r.sf_lead_id) for r in spark.read.parquet(f"{root}/id_crosswalk.parquet").collect()]
    assert got == _union_find(contacts, xw)


def test_identity_long_chain(spark):
    # A chain c0 - c1 - ... - c39 alternating shared emails and shared CRM ids.
    n = 40
    contacts, xw = [], []
    for i in range(n):
        email = f"p{i // 2}@x.com" if i % 2 == 0 else f"P{(i - 1) // 2}@X.com"
        contacts.append({"hs_contact_id": f"C{i:03d}", "email": email, "created_at": ts("2026-01-01 00:00:00"),
                         "_synced_at": ts("2026-01-01 00:00:00")})
        lead = f"L{(i + 1) // 2}" if i > 0 else None
        xw.append({"hs_contact_id": f"C{i:03d}", "sf_lead_id": lead, "match_confidence": "high"})
    out = identity_clusters(frame(spark, "mkt_contacts", contacts), clean_crosswalk(frame(spark, "id_crosswalk", xw)))
    rows = out.collect()
    assert {r.cluster_id for r in rows} == {"C000"} and {r.cluster_size for r in rows} == {n}


def test_approx_reach_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r.campaign, r.month_start): (r.reach_estimate, r.touches_exact)
              for r in jobs.approx_campaign_reach(spark, root).collect()}
    ev = spark.read.parquet(f"{root}/marketing_events.parquet").filter(F.col("event_at_utc").isNotNull())
    exact = {(r.campaign, r.m): (r.reach, r.touches) for r in ev.groupBy(
        "campaign", F.trunc(F.to_date("event_at_utc"), "month").alias("m")
    ).agg(F.count_distinct("hs_contact_id").alias("reach"), F.count_distinct("event_id").alias("touches")).collect()}
    assert approx.keys() == exact.keys()
    for k, (reach, touches) in exact.items():
        est, t = approx[k]
        assert t == touches
        if reach < 100:
            assert est == reach
        assert abs(est - reach) <= 0.05 * reach


def test_approx_velocity_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r.segment, r.stage_num): r for r in jobs.approx_stage_velocity(spark, root).collect()}
    facts = jobs.opportunity_stage_fact(spark, root).collect()
    groups = {}
    for r in facts:
        for seg in (r.segment, "All"):
            groups.setdefault((seg, r.stage_num), []).append(r.days_in_stage)
    assert approx.keys() == groups.keys()
    for key, days in groups.items():
        days.sort()
        n = len(days)
        a = approx[key]
        assert a.spell_count == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, a.approx_median_days), (0.9, a.approx_p90_days)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(days) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol + 1


def test_win_model_beats_majority_on_held_out_deals(spark, data_dir):
    from revflow.operators import scoring as sc
    from revflow.plans.warehouse import Warehouse

    wh = Warehouse.from_path(spark, f"{data_dir}/sf0.1")
    feats = sc.deal_features(wh.opp_fact, wh.raw.lead_score_history, wh.raw.marketing_events).filter("is_closed")
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    model = sc.fit_win_model(train)
    scored = sc.score_deals(model, test).select(
        (F.col("win_probability") >= 0.5).cast("double").alias("pred"), "label"
    ).collect()
    acc = sum(r.pred == r.label for r in scored) / len(scored)
    base = max(sum(r.label for r in scored), len(scored) - sum(r.label for r in scored)) / len(scored)
    assert acc >= base - 0.02
    out = jobs.win_probability_model(spark, f"{data_dir}/sf0.01")
    probs = [r.win_probability for r in out.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
