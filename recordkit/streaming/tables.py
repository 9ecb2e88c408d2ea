"""Tables written one micro-batch at a time.

A :class:`BatchLog` stores each micro-batch's rows under
``<root>/batch_id=<N>/``. Writing batch ``N`` replaces only that folder, so a
batch that Structured Streaming replays after a failure overwrites its own
earlier attempt instead of appending twice; together with the query's
checkpoint this gives exactly-once output. Readers see either every row
(:meth:`BatchLog.read`) or the latest row per key (:meth:`BatchLog.latest`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class BatchLog:
    """An append-only Parquet table partitioned by micro-batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or re-write) the rows of one micro-batch."""
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Every row with its ``batch_id``; empty when nothing was written yet."""
        try:
            return spark.read.parquet(self.root)
        except AnalysisException as error:
            if schema is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], f"{schema}, batch_id int")

    def before(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """Rows of batches earlier than ``batch_id`` (what a replay must not see)."""
        return self.read(spark, schema).where(F.col("batch_id") < batch_id)

    def latest(self, spark: SparkSession, keys: Sequence[str], cols: Sequence[str],
               schema: str | None = None) -> DataFrame:
        """The most recent row per key (greatest batch id wins)."""
        rows = self.read(spark, schema)
        best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("_b")
        return rows.groupBy(*keys).agg(best).select(
            *keys, *[F.col(f"_b.{c}").alias(c) for c in cols])
