"""A streaming source backed by a landing directory of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablesync.storage import StoragePath

BATCH_BYTES = 64 * 2**30


class FileFeed:
    """A file stream with an explicit schema. ``batch_bytes`` limits the micro-batch size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        batch_bytes: int = BATCH_BYTES,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark = spark
        self._folder = StoragePath.of(spark, path)
        self._batch_bytes = batch_bytes

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the feed. Each file becomes visible only once it is fully written."""
        df.to(self.schema).write.mode("append").parquet(self._folder.uri)

    def stream(self, spark: SparkSession | None = None) -> DataFrame:
        """Return a streaming DataFrame, using the feed's session unless ``spark`` is given."""
        reader = (spark or self.spark).readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", self._batch_bytes).parquet(
            self._folder.pattern
        )
