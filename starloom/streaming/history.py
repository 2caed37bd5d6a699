"""Append-only history tables with lookup by event date, used to handle late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.functions.times import week_start
from starloom.storage.tables import Table, Warehouse


def history_table(name: str, columns: str) -> Table:
    """Define a table partitioned by event week and batch ID, with files sorted by ``day``."""
    return Table(
        name,
        f"{columns}, day date, week date, batch_id bigint",
        ("week", "batch_id"),
        ("day",),
    )


class HistoryStore:
    """Batch-scoped access to a ``history_table``. Each batch writes its own partitions, so replays are idempotent."""

    def __init__(self, warehouse: Warehouse, table: Table, batch_id: int):
        self.warehouse = warehouse
        self.table = table
        self.batch_id = batch_id

    def earlier(self, batch_df: DataFrame) -> DataFrame:
        """Read earlier batches' rows for each ``day`` in ``batch_df``, without listing other weeks' partitions."""
        day_week_pairs = []
        if self.warehouse.has_data(self.table):
            days = batch_df.select("day").distinct()
            day_week_pairs = days.select(
                col("day").cast("string"), week_start("day").cast("string")
            ).collect()
        history_df = self.warehouse.read_partitions(
            self.table, {f"week={week}" for _, week in day_week_pairs}
        )
        day_filter = col("day").isin(
            [lit(day).cast("date") for day, _ in day_week_pairs]
        )
        return history_df.filter(day_filter & (col("batch_id") < self.batch_id))

    def record(self, df: DataFrame) -> DataFrame:
        """Write the batch's rows and read them back."""
        batch_df = df.withColumns(
            {"week": week_start("day"), "batch_id": lit(self.batch_id)}
        )
        self.warehouse.overwrite_partitions(self.table, batch_df)
        return self.warehouse.read_partitions(
            self.table, [f"week=*/batch_id={self.batch_id}"]
        )

    def record_unseen(self, df: DataFrame, key_columns: list[str]) -> DataFrame:
        """Write and return one row per key not seen in earlier batches. Rows sharing a key must be exact duplicates."""
        return self.record(
            df.distinct().join(self.earlier(df), key_columns, "left_anti")
        )
