"""Builders of small made-up raw tables for the tests."""

import datetime as dt
from decimal import Decimal

from revflow.sources.raw import RAW_SCHEMAS, RawTables


def frame(spark, name, rows):
    """Rows given as dicts (missing columns null) under a raw table's schema."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def raw_tables(spark, **tables):
    return RawTables.from_frames(spark, {n: frame(spark, n, rows) for n, rows in tables.items()})


SEGMENT_MAP = [
    {"segment_raw": s, "segment_canonical": c}
    for s, c in [("SMB", "SMB"), ("Mid-Market", "Mid-Market"), ("Enterprise", "Enterprise")]
]

T0 = dt.datetime(2026, 1, 1)


def ts(text):
    return dt.datetime.fromisoformat(text)


def d(text):
    return dt.date.fromisoformat(text)


def money(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def opp(opp_id, **kw):
    row = {
        "opp_id": opp_id, "account_id": "ACC-1", "owner_id": "USR-1", "opp_name": f"Deal {opp_id}",
        "opp_stage": "Demo", "opp_stage_num": 2, "opp_amount": money(5000), "currency": "USD",
        "opp_type": "New Business", "lead_source": "Inbound", "is_partner_sourced": False,
        "created_date": d("2026-01-10"), "close_date": None, "is_won": False, "is_closed": False,
        "is_test": False, "source_hs_contact_id": "HS-1", "source_sf_lead_id": "L-1",
        "_synced_at": ts("2026-04-01 06:00:00"),
    }
    row.update(kw)
    return row
