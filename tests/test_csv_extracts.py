"""Header CSV extracts: values survive, and a faulty file stops the load before it writes."""

import os

import pytest
from pyspark.sql import types as T

from revflow.sources.csv_extracts import load_csv_extracts, profile_columns

SCHEMA = {"people": T.StructType().add("id", "integer").add("name", "string").add("at", T.TimestampNTZType())}


def _deliver(folder, *files):
    os.makedirs(f"{folder}/csv/people")
    for i, text in enumerate(files):
        with open(f"{folder}/csv/people/{i}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_values_survive(spark, scratch):
    _deliver(scratch, 'id,name,at\n1," a, ""b""\\ \nc",2026-01-02 03:04:05\n2,,\n', "id,name,at\n3,é,2026-01-02 03:04:05.25\n")
    people = load_csv_extracts(spark, f"{scratch}/csv", f"{scratch}/typed", SCHEMA)["people"]
    rows = {r.id: r for r in people.collect()}
    assert rows[1].name == ' a, "b"\\ \nc' and rows[2].name is None and rows[2].at is None
    assert rows[3].at.microsecond == 250000
    profile = {r.column_name: r for r in profile_columns({"people": people}).collect()}
    assert (profile["name"].row_count, profile["name"].null_count, profile["name"].characters) == (3, 1, 12)
    assert profile["at"].max_value == "2026-01-02 03:04:05.25" and profile["id"].characters is None


@pytest.mark.parametrize("faulty", ["id,at\n4,2026-01-02 03:04:05\n", "id,name,at\nfour,x,\n"])
def test_faulty_file_writes_nothing(spark, scratch, faulty):
    _deliver(scratch, "id,name,at\n1,a,\n", faulty)
    with pytest.raises(Exception):
        load_csv_extracts(spark, f"{scratch}/csv", f"{scratch}/typed", SCHEMA)
    assert not os.path.exists(f"{scratch}/typed")
