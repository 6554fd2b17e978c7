"""Table schemas, reads with declared schemas, and stored tables."""

from fundlens.sources.schemas import (
    CAMPAIGN_SCHEMA,
    CAMPAIGN_UPDATE_SCHEMA,
    DONATION_SCHEMA,
    DONOR_FEATURE_SCHEMA,
)
from fundlens.sources.tables import (
    interim_table,
    publish_table,
    published_table,
    read_declared,
    read_jdbc_table,
    read_table,
    rows_if_any,
    stored_table,
    stream_path,
    table_path,
)

__all__ = [
    "stream_path",
    "CAMPAIGN_SCHEMA",
    "CAMPAIGN_UPDATE_SCHEMA",
    "DONATION_SCHEMA",
    "DONOR_FEATURE_SCHEMA",
    "interim_table",
    "publish_table",
    "published_table",
    "read_declared",
    "read_jdbc_table",
    "read_table",
    "rows_if_any",
    "stored_table",
    "table_path",
]
