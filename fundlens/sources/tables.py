"""Reading input tables with their declared schemas, and storing derived tables.

Inputs are Parquet, or a database read over JDBC in parallel ranges. A read checks the file's columns against the declared
schema before anything runs, so a missing or mistyped column fails the job at
planning time instead of producing NULLs. Only the declared columns are
selected, so later projections prune the scan further.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.session import MAX_SHUFFLE_PARTITIONS, work_dir
from fundlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """``path`` in a form a streaming file source accepts whether it names a folder
    of Parquet files or a single file.

    The file source takes its base folder from a plain path, which fails for a
    single file; a glob is resolved instead. Writing the last character as a
    one-letter class (``donations.parque[t]``) makes a glob that matches only
    ``path`` itself.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` and project it onto ``schema``.

    Raises :class:`SchemaMismatch` when a declared column is missing or has
    another type. Extra columns in the files are ignored.
    """
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Read one of the known tables from a database over JDBC, projected onto its schema.

    The read is split into ``num_partitions`` range queries on the numeric
    ``partition_column`` (an id column), so executors fetch in parallel instead
    of one connection streaming the whole table. Columns are cast to the
    declared types; a missing column fails the job at planning time. ``columns``
    maps the database's column names to ours where they differ;
    ``partition_column`` is named as in the database.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    absent = [c for c in columns or {} if c not in df.columns]
    if absent:
        raise SchemaMismatch(f"{table}: missing mapped columns {', '.join(absent)}")
    if columns:
        df = df.select(*(df[source].alias(ours) for source, ours in columns.items()))
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (campaigns, donations, campaign_updates) from a folder."""
    return read_declared(spark, table_path(tables_dir, name), SCHEMAS[name])


def rows_if_any(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet rows at ``path``, none if nothing was ever written there.

    Only a missing path counts as nothing; every other error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


_VERSIONS = "number long, version string"


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a new version below ``location`` and make it the current one.

    A rerun replaces what readers of :func:`published_table` see without touching
    earlier files, and a run that dies halfway leaves the current version as it was.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    stored_table(df, f"{location}/{version}")
    last = rows_if_any(spark, f"{location}/current", _VERSIONS).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, version)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{location}/current")
    return published_table(spark, location)


def published_table(spark: SparkSession, location: str) -> DataFrame:
    """The current version of a table written by :func:`publish_table`."""
    current = spark.read.schema(_VERSIONS).parquet(f"{location}/current").orderBy(F.desc("number"), "version").first()
    return spark.read.parquet(f"{location}/{current.version}")


def stored_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    The read-back frame starts a fresh lineage at the stored files, so later
    jobs reuse the result instead of recomputing it. ``path`` must not exist
    yet: a stored table never replaces data that is already there.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def interim_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared work folder and read back.

    For a result that several parts of one plan need: it is worked out once, and
    a lost executor costs a read instead of a recomputation.
    """
    return stored_table(df, f"{work_dir(df.sparkSession, name)}/data")


def dealt_by(df: DataFrame, table: DataFrame, *cols: str) -> DataFrame:
    """``df`` with the rows of one key in one partition, in four times as many partitions as ``table``'s files are read in.

    A grouping by ``cols`` that follows needs no other shuffle and holds the groups of
    one partition. Adaptive execution merges the partitions of a plain grouping until
    there is about one per core, so there a task would hold more the larger the table is.
    Rows of one key are not combined first: use this where no key has a large share of them.
    """
    return df.repartition(min(4 * table.rdd.getNumPartitions(), MAX_SHUFFLE_PARTITIONS), *cols)
