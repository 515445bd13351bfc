"""The eleven raw CRM and marketing extracts: declared schemas and loaders.

Each extract is one table (a Parquet file or folder, or a catalog table).
Loading selects the declared columns in declared order, so Catalyst prunes
unused columns at the scan and pushes filters into it; types are checked by
:mod:`revflow.sources.ingest` when extracts are landed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "segment_map": _schema(("segment_raw", S), ("segment_canonical", S)),
    "crm_users": _schema(
        ("user_id", S), ("full_name", S), ("email", S), ("role", S), ("segment_raw", S),
        ("timezone", S), ("is_active", B), ("_synced_at", TS),
    ),
    "crm_accounts": _schema(
        ("account_id", S), ("account_name", S), ("segment_raw", S), ("industry", S),
        ("country", S), ("employee_count", I), ("created_date", D), ("is_test", B),
        ("_synced_at", TS),
    ),
    "mkt_contacts": _schema(
        ("hs_contact_id", S), ("email", S), ("account_name_freetext", S),
        ("lifecycle_stage_hs", S), ("hs_lead_score", I), ("lead_source_hs", S),
        ("segment_raw_hs", S), ("country", S), ("created_at", TS), ("is_internal", B),
        ("_synced_at", TS),
    ),
    "id_crosswalk": _schema(("hs_contact_id", S), ("sf_lead_id", S), ("match_confidence", S)),
    "lead_score_history": _schema(
        ("score_event_id", S), ("hs_contact_id", S), ("old_score", I), ("new_score", I),
        ("changed_at", TS), ("_synced_at", TS),
    ),
    "lifecycle_history": _schema(("hs_contact_id", S), ("lifecycle_stage", S), ("entered_at", TS)),
    "crm_opportunities": _schema(
        ("opp_id", S), ("account_id", S), ("owner_id", S), ("opp_name", S), ("opp_stage", S),
        ("opp_stage_num", I), ("opp_amount", MONEY), ("currency", S), ("opp_type", S),
        ("lead_source", S), ("is_partner_sourced", B), ("created_date", D), ("close_date", D),
        ("is_won", B), ("is_closed", B), ("is_test", B), ("source_hs_contact_id", S),
        ("source_sf_lead_id", S), ("_synced_at", TS),
    ),
    "opp_stage_history": _schema(
        ("history_id", S), ("opp_id", S), ("from_stage_num", I), ("to_stage_num", I),
        ("changed_at", TS), ("changed_by", S), ("_synced_at", TS),
    ),
    "crm_activities": _schema(
        ("activity_id", S), ("lead_id", S), ("owner_id", S), ("activity_type", S),
        ("activity_at", TS), ("_synced_at", TS),
    ),
    "marketing_events": _schema(
        ("event_id", S), ("hs_contact_id", S), ("event_type", S), ("event_at_utc", TS),
        ("campaign", S), ("_synced_at", TS),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables whose rows carry the time they were synced from their system.
SYNCED_TABLES: tuple[str, ...] = tuple(n for n, s in RAW_SCHEMAS.items() if "_synced_at" in s.names)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract from ``root`` under its declared schema.

    Giving the schema skips footer inference; files are checked against the
    declared types when they are landed (:mod:`revflow.sources.ingest`).
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract delivered as header CSV: blank fields as null, ISO
    dates and timestamps, ``true``/``false`` booleans."""
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_raw_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read an extract already landed as a catalog table, projected onto its
    declared columns and types."""
    df = spark.table(table)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields])


class RawTables:
    """Lazily loaded raw extracts under one folder (or any mapping of frames).

    ``RawTables.from_path(spark, root)`` reads ``root/<name>.parquet``;
    ``RawTables.from_frames(spark, {...})`` wraps frames built elsewhere, as
    tests and staged tables do.
    """

    def __init__(self, spark: SparkSession, loader):
        self.spark = spark
        self._loader = loader

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(spark, lambda name: read_raw(spark, root, name))

    @classmethod
    def from_csv(cls, spark: SparkSession, root: str) -> "RawTables":
        """Extracts delivered as ``root/<name>.csv``."""
        return cls(spark, lambda name: read_raw_csv(spark, f"{root.rstrip('/')}/{name}.csv", name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "RawTables":
        """Extracts landed as tables ``database.<name>``."""
        return cls(spark, lambda name: read_raw_table(spark, f"{database}.{name}", name))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        def load(name: str) -> DataFrame:
            if name in frames:
                return frames[name]
            return spark.createDataFrame([], RAW_SCHEMAS[name])

        return cls(spark, load)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def segment_map(self) -> DataFrame:
        return self._loader("segment_map")

    @cached_property
    def crm_users(self) -> DataFrame:
        return self._loader("crm_users")

    @cached_property
    def crm_accounts(self) -> DataFrame:
        return self._loader("crm_accounts")

    @cached_property
    def mkt_contacts(self) -> DataFrame:
        return self._loader("mkt_contacts")

    @cached_property
    def id_crosswalk(self) -> DataFrame:
        return self._loader("id_crosswalk")

    @cached_property
    def lead_score_history(self) -> DataFrame:
        return self._loader("lead_score_history")

    @cached_property
    def lifecycle_history(self) -> DataFrame:
        return self._loader("lifecycle_history")

    @cached_property
    def crm_opportunities(self) -> DataFrame:
        return self._loader("crm_opportunities")

    @cached_property
    def opp_stage_history(self) -> DataFrame:
        return self._loader("opp_stage_history")

    @cached_property
    def crm_activities(self) -> DataFrame:
        return self._loader("crm_activities")

    @cached_property
    def marketing_events(self) -> DataFrame:
        return self._loader("marketing_events")
