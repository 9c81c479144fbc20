"""Materialized scratch tables with row counts, used to decide whether to broadcast in a join."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.skew import plan_join_keys
from starcast.sources.scratch import materialize

BROADCAST_MAX_ROWS_CONF = "spark.starcast.llm.broadcastMaxRows"


def broadcast_max_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcast tables, assuming a few numbers or hashes per row."""
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, "500000"))


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame stored in the shared scratch directory, with an upper bound on its row count."""

    rows: DataFrame
    n_rows: int

    @property
    def is_small(self) -> bool:
        return self.n_rows <= broadcast_max_rows(self.rows.sparkSession)

    @property
    def side(self) -> DataFrame:
        """The DataFrame to join, with a broadcast hint if small. Rows must be fixed-width."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def look_up(self, df: DataFrame, key: str, how: str = "left") -> DataFrame:
        """Join ``df`` to this table on a possibly skewed key: broadcast if small, else salted."""
        if self.is_small:
            return df.join(self.side, key, how)
        (salted_key,) = plan_join_keys(df, key)
        return salted_key.join(df, self.rows, how)


def store(df: DataFrame, label: str) -> MaterializedTable:
    """Materialize ``df`` to the scratch directory and get its row count from the file footers."""
    table = materialize(df, label)
    return MaterializedTable(table, table.count())
