"""External band-keyed stores, accessed through a Spark data source format and its options."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadband.operators.latest import latest_per_key
from roadband.sources.folders import PartitionedFolder
from roadband.workspace import escape_glob_path

STORE_SCHEMA = (
    "predicted_risk string, id string, timestamp timestamp, latitude double, longitude double, actual_severity int, "
    "event_time timestamp"
)

# Maps store column names to the library's column names.
STORE_COLUMN_MAPPING = {
    "predicted_risk": "predicted_risk",
    "id": "accident_uuid",
    "timestamp": "accident_time",
    "latitude": "latitude",
    "longitude": "longitude",
    "actual_severity": "actual_severity",
    "event_time": "event_time",
}


class ExternalStore:
    """A store that upserts appended rows by key, which makes deliveries idempotent."""

    def __init__(
        self, spark: SparkSession, format: str, options: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.format = format
        self.options = dict(options)

    def deliver(self, df: DataFrame) -> None:
        """Write band-keyed rows, one per key, to the store. Write errors propagate to the caller."""
        store_df = df.selectExpr(
            *(
                f"{library_col} AS {store_col}"
                for store_col, library_col in STORE_COLUMN_MAPPING.items()
            )
        )
        store_df.write.format(self.format).options(**self._write_options()).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        return self._rows().selectExpr(
            *(
                f"{store_col} AS {library_col}"
                for store_col, library_col in STORE_COLUMN_MAPPING.items()
            )
        )

    def _write_options(self) -> dict[str, str]:
        return self.options

    def _rows(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()


class FileStore(ExternalStore):
    """Emulates upserts on files: each delivery is a partition under ``path``, and reads keep the latest row per key."""

    def __init__(
        self, spark: SparkSession, format: str, options: Mapping[str, str]
    ) -> None:
        super().__init__(spark, format, options)
        self._deliveries = PartitionedFolder(
            spark, options["path"], STORE_SCHEMA, "delivery"
        )

    def _write_options(self) -> dict[str, str]:
        return self.options | {
            "path": self._deliveries.part(self._deliveries.next_part()).path
        }

    def _rows(self) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(
            f"{STORE_SCHEMA}, delivery bigint"
        )
        deliveries_df = reader.options(
            **self.options | {"path": escape_glob_path(self.options["path"])}
        ).load()
        return latest_per_key(deliveries_df, ["predicted_risk", "id"], "delivery")


def open_store(
    spark: SparkSession, format: str, options: Mapping[str, str]
) -> ExternalStore:
    """Return a file-based store if the options include a ``path``, otherwise a store with native upserts."""
    return (FileStore if "path" in options else ExternalStore)(spark, format, options)
