"""Read a streaming query's checkpointed state through Spark's state data source."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from leadline.sources.files import Location

# Column names that Spark's state data source uses for value, list and map state.
STATE_VALUE_COLUMNS = ("value", "list_element", "user_map_value")


class StateReader:
    """Read-only access to the state of a query's last stateful operator.

    ``columns`` is a DDL schema listing the keys and then the values: aggregation buffers, or the
    fields of a processor's state ``variable``. List and map state yield one row per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        columns: str,
        variable: str | None = None,
    ):
        self.spark = spark
        self.checkpoint = checkpoint
        self._columns = columns
        self._options = {"stateVarName": variable} if variable else {}

    def batches(self) -> list[int]:
        """List the committed batch IDs retained by ``spark.sql.streaming.minBatchesToRetain``."""
        file_names = (Location(self.spark, self.checkpoint) / "commits").names()
        return sorted(int(name) for name in file_names if name.isdigit())

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Read the state as of a batch (default: latest). It is empty before the first batch."""
        if batch_no is None:
            batch_no = max(self.batches(), default=-1)
        if batch_no < 0:
            return self.spark.createDataFrame([], self._columns)
        state_df = self._reader(batchId=batch_no).load(self.checkpoint)
        return self._flattened(state_df)

    def changes(self, after_batch: int, end_batch: int) -> DataFrame:
        """Read the change feed for ``(after_batch, end_batch]``, with ``batch_no`` and ``deleted``.

        Only those batches' changelogs are read, regardless of the total state size.
        """
        if after_batch >= end_batch:
            schema = f"batch_no BIGINT, deleted BOOLEAN, {self._columns}"
            return self.spark.createDataFrame([], schema)
        reader = self._reader(
            changeStartBatchId=after_batch + 1, changeEndBatchId=end_batch
        )
        change_feed = reader.option("readChangeFeed", True).load(self.checkpoint)
        return self._flattened(
            change_feed, batch_no="batch_id", deleted="change_type = 'delete'"
        )

    def _reader(self, **batch_options: int) -> DataFrameReader:
        missing_batches = set(batch_options.values()) - set(self.batches())
        if missing_batches:
            raise ValueError(
                f"{self.checkpoint} does not retain batch {min(missing_batches)}"
            )
        return self.spark.read.format("statestore").options(
            **self._options, **batch_options
        )

    def _flattened(self, df: DataFrame, **extra_cols: str) -> DataFrame:
        value_expr = next(
            f"{name}.*" for name in STATE_VALUE_COLUMNS if name in df.columns
        )
        names = StructType.fromDDL(self._columns).names
        return df.selectExpr(*extra_cols.values(), "key.*", value_expr).toDF(
            *extra_cols, *names
        )
