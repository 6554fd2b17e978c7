"""Reading declared tables: schema checks, and the JDBC reader's projection.

No database runs here, so the JDBC read is handed a stand-in reader that
returns a DataFrame built in the test; what is checked is the request it
makes (ranges on an id column) and the projection onto the declared schema.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.sources import CAMPAIGN_SCHEMA, read_jdbc_table
from fundlens.sources.tables import SchemaMismatch


class StandInReader:
    def __init__(self, df):
        self.df = df
        self.calls = []

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return self.df


class StandInSession:
    def __init__(self, df):
        self.read = StandInReader(df)


def test_jdbc_read_splits_by_id_and_casts_to_the_declared_schema(spark):
    # Made-up rows as a database would return them: ints and strings, an extra column.
    rows = [(1, 5000, "2024-01-01 00:00:00", None, "x")]
    raw = spark.createDataFrame(rows, "campaign_id int, target_cents int, posted_at string, funded_at string, note string")
    session = StandInSession(raw)
    df = read_jdbc_table(session, "jdbc:example://db", "profiles", "campaigns", "campaign_id", 1, 1000, 16)
    assert df.schema == CAMPAIGN_SCHEMA
    assert df.collect()[0]["posted_at"] == dt.datetime(2024, 1, 1)
    (_, table, kwargs), = session.read.calls
    assert table == "profiles"
    assert (kwargs["column"], kwargs["lowerBound"], kwargs["upperBound"], kwargs["numPartitions"]) == ("campaign_id", 1, 1000, 16)


def test_jdbc_read_names_missing_columns(spark):
    raw = spark.createDataFrame([(1, 5000)], "campaign_id int, target_cents int")
    with pytest.raises(SchemaMismatch, match="posted_at"):
        read_jdbc_table(StandInSession(raw), "jdbc:example://db", "profiles", "campaigns", "campaign_id", 1, 10, 2)
