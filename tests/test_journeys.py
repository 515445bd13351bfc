"""Journey models on small made-up deals, compared with plain versions of their definitions."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np

from revflow.operators.journeys import removal_effect_attribution, winning_journeys

KINDS = ["email_click", "form_submit", "webinar_attended"]


def made_up_deals(seed, campaigns, deals=60):
    rng = random.Random(seed)
    return [(f"O{i}", rng.random() < 0.4, Decimal(rng.randint(100, 999)), [(rng.choice(campaigns), rng.choice(KINDS)) for _ in range(rng.randint(1, 7))]) for i in range(deals)]


def journey_frame(spark, deals):
    rows = [(o, f"{o}-{k}", k + 1, campaign, won, amount) for o, won, amount, touches in deals for k, (campaign, _) in enumerate(touches)]
    return spark.createDataFrame(rows, "opp_id string, event_id string, touch_rank int, campaign string, is_won boolean, opp_amount decimal(18,2)")


def chance_of_winning(deals, without=()):
    """The chance of reaching 'won' when every step into a campaign in ``without`` leads to 'lost'."""
    steps = Counter(step for _, won, _, touches in deals for step in itertools.pairwise(["start", *[(c,) for c, _ in touches], "won" if won else "lost"]))
    places = sorted({a for a, _ in steps}, key=str)
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    matrix, wins = np.eye(len(places)), np.zeros(len(places))
    for (a, b), n in steps.items():
        if b == "won":
            wins[places.index(a)] += n / leaving[a]
        elif b != "lost" and b not in without:
            matrix[places.index(a), places.index(b)] -= n / leaving[a]
    return np.linalg.solve(matrix, wins)[places.index("start")]


def test_removal_effects_equal_a_chain_solved_anew_for_each_campaign(spark):
    deals = made_up_deals(3, ["a", "b", "B", None])
    found = {r["campaign"]: r for r in removal_effect_attribution(journey_frame(spark, deals)).collect()}
    whole = chance_of_winning(deals)
    won = [d for d in deals if d[1]]
    assert abs(whole - len(won) / len(deals)) < 1e-12
    effects = {c: 1 - chance_of_winning(deals, {(c,)}) / whole for c in ("a", "b", "B", None)}
    amount = float(sum(d[2] for d in won))
    for campaign, effect in effects.items():
        assert found[campaign]["removal_effect"] == round(effect, 8)
        assert abs(found[campaign]["credited_amount"] - amount * effect / sum(effects.values())) < 0.006
        assert found[campaign]["journeys"] == sum(any(c == campaign for c, _ in d[3]) for d in deals)


def test_without_won_deals_nobody_gets_credit(spark):
    deals = [("O1", False, Decimal(5), [("a", "x")])]
    assert [tuple(r) for r in removal_effect_attribution(journey_frame(spark, deals)).collect()] == [("a", 1, 0.0, 0.0)]
    assert removal_effect_attribution(journey_frame(spark, deals).limit(0)).collect() == []


def test_patterns_equal_all_subsequences(spark):
    deals = made_up_deals(4, ["a"], 80)
    events = spark.createDataFrame([(f"{o}-{k}", kind) for o, _, _, touches in deals for k, (_, kind) in enumerate(touches)], "event_id string, event_type string")
    found = {r["pattern"]: r for r in winning_journeys(journey_frame(spark, deals), events.unionByName(events)).collect()}
    counts = {True: Counter(), False: Counter()}
    for _, won, _, touches in deals:
        kinds = [kind for _, kind in touches]
        counts[won].update({" > ".join(p) for n in range(1, 6) for p in itertools.combinations(kinds, n)})
    won, lost = sum(d[1] for d in deals), sum(not d[1] for d in deals)
    want = {p: (n, counts[False][p]) for p, n in counts[True].items() if n >= 2 and 20 * n >= won}
    assert {p: (r["won_journeys"], r["lost_journeys"]) for p, r in found.items()} == want
    for r in found.values():
        assert r["lift"] == ((r["won_journeys"] / won) / (r["lost_journeys"] / lost) if r["lost_journeys"] else None)
