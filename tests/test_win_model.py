"""The win model finds a signal planted in made-up deals, and looks at nothing later than their creation."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from helpers import frame, opp, ts
from revflow.config import DEFAULT
from revflow.operators import scoring
from revflow.plans.warehouse import Warehouse
from revflow.sources.raw import RawTables


def test_planted_signal_is_found_on_unseen_deals(spark):
    draw = random.Random(3)
    deals, scores = [], []
    for i in range(600):
        before = draw.randrange(100)
        won = draw.random() < (0.95 if before >= 50 else 0.05)
        contact = f"HS-{i}"
        deals.append(opp(f"OPP-{i:04}", source_hs_contact_id=contact, is_won=won, is_closed=True, opp_stage_num=5 if won else 6))
        # After creation the score turns round, which would mislead a model that looked ahead.
        for n, (score, at) in enumerate([(before, "2026-01-05"), (99 - before, "2026-02-01")]):
            scores.append({"score_event_id": f"S-{i}-{n}", "hs_contact_id": contact, "new_score": score, "changed_at": ts(at)})
    raw = RawTables.from_frames(spark, {
        "crm_opportunities": frame(spark, "crm_opportunities", deals),
        "lead_score_history": frame(spark, "lead_score_history", scores),
    })
    wh = Warehouse(raw, DEFAULT)
    features = scoring.deal_features(wh.opp_fact, raw.lead_score_history, raw.marketing_events).cache()
    seen, unseen = (features.filter(f"crc32(opp_id) % 4 {sign} 0") for sign in ("<>", "="))
    scored = scoring.score_deals(scoring.fit_win_model(seen), unseen)
    assert unseen.count() > 100
    assert BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(scored) > 0.85


def test_features_are_written_and_not_cached(spark):
    raw = RawTables.from_frames(spark, {
        "crm_opportunities": frame(spark, "crm_opportunities", [
            opp(f"OPP-{i}", opp_name=f"Deal {i}", is_won=i % 2 == 0, is_closed=i < 8) for i in range(10)
        ]),
    })
    scored = scoring.win_probability_model(Warehouse(raw, DEFAULT).opp_fact, raw.lead_score_history, raw.marketing_events)
    assert "InMemoryTableScan" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 2
