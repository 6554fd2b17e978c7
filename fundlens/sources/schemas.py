"""Declared schemas of the input and output tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CAMPAIGN_SCHEMA = StructType(
    [
        StructField("campaign_id", LongType()),
        StructField("target_cents", LongType()),
        StructField("posted_at", TimestampNTZType()),
        StructField("funded_at", TimestampNTZType()),
    ]
)

DONATION_SCHEMA = StructType(
    [
        StructField("donation_id", LongType()),
        StructField("donor_id", LongType()),
        StructField("campaign_id", LongType()),
        StructField("amount_cents", LongType()),
        StructField("tip_cents", LongType()),
        StructField("donated_at", TimestampNTZType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)

CAMPAIGN_UPDATE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("campaign_id", LongType()),
        StructField("op", StringType()),
        StructField("target_cents", LongType()),
        StructField("funded_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)

DONOR_FEATURE_SCHEMA = StructType(
    [
        StructField("donor_id", LongType()),
        StructField("dollars_per_day", DoubleType()),
        StructField("mean_gap_days", DoubleType()),
        StructField("gifts_per_day", DoubleType()),
        StructField("tip_ratio", DoubleType()),
    ]
)

SCHEMAS = {
    "campaigns": CAMPAIGN_SCHEMA,
    "donations": DONATION_SCHEMA,
    "campaign_updates": CAMPAIGN_UPDATE_SCHEMA,
}
