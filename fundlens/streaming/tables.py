"""Tables that a streaming query appends to once per micro-batch.

A ``foreachBatch`` sink can run the same batch twice: Spark replays the last
batch after a restart when the batch's output was written but its commit was
not recorded. So each batch writes a folder of its own (``part=N``), and a replay
of batch N overwrites that folder: no row is appended twice.

Tables that stay current are kept in the same way. A batch appends what it adds to
each key, and reading sums the parts up, so a batch costs what it brings,
whatever the size of the history.

The folder is the caller's choice, normally inside the shared checkpoint
folder, so every executor can reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundlens.sources.tables import rows_if_any


class BatchParts:
    """An append-only table written as one folder per micro-batch.

    With ``block`` (a column name and a bigint expression), each batch folder
    is further partitioned by that expression, so a lookup that knows which
    blocks it needs reads only those folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, block: tuple[str, Column] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.block = block
        extra = [StructField(block[0], LongType())] if block else []
        self.read_schema = StructType([*schema.fields, *extra, StructField("part", LongType())])

    def before(self, batch_id: int, with_block: bool = False) -> DataFrame:
        """Rows appended by batches earlier than ``batch_id`` (folders pruned by id),
        with the block column too when ``with_block``."""
        df = rows_if_any(self.spark, self.path, self.read_schema)
        cols = self.schema.fieldNames() + ([self.block[0]] if with_block and self.block else [])
        return df.where(F.col("part") < F.lit(batch_id)).select(*cols)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write batch ``batch_id``'s rows, replacing whatever an earlier attempt left."""
        out = df.select(*self.schema.fieldNames())
        target = f"{self.path}/part={batch_id}"
        if self.block:
            # Rows of a block meet before they are written, or every task would leave a file in every block;
            # rebalancing still splits a block that holds most of a large batch.
            blocked = out.withColumn(*self.block).hint("rebalance", self.block[0])
            blocked.write.mode("overwrite").partitionBy(self.block[0]).parquet(target)
        else:
            out.write.mode("overwrite").parquet(target)

    def part(self, batch_id: int) -> DataFrame:
        """The rows batch ``batch_id`` wrote, read back from its folder."""
        folder = f"{self.path}/part={batch_id}"
        if self.block:
            schema = StructType([*self.schema.fields, StructField(self.block[0], LongType())])
            return self.spark.read.schema(schema).parquet(folder).select(*self.schema.fieldNames())
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self) -> DataFrame:
        """Everything appended so far."""
        return rows_if_any(self.spark, self.path, self.read_schema).select(*self.schema.fieldNames())
