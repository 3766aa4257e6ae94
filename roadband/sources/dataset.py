"""Access the six tables in a data folder, each stored as a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

from roadband.model.bundle import SeverityModel, load_current, load_releases
from roadband.sources.csv_files import DeliveryTable
from roadband.sources.logs import MESSAGE_SCHEMA
from roadband.sources.predictions import REPORT_SCHEMA, WRITE_SCHEMA

HISTORY_SCHEMA = "accident_id string, start_time timestamp, start_lat double, start_lng double, severity int, description string"
STORED_SCHEMA = f"accident_uuid string, predicted_risk string, {REPORT_SCHEMA}"


class Dataset:
    """The tables in a data folder. Schemas are explicit, so opening a table does not read any data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def files(self) -> DeliveryTable:
        """The delivered CSV files."""
        return DeliveryTable(self.spark, self.path("accident_files"))

    @property
    def history(self) -> DataFrame:
        """Historical accident reports, used as training data."""
        return self._read("accident_history", HISTORY_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """The message log."""
        return self._read("accident_messages", MESSAGE_SCHEMA)

    @property
    def writes(self) -> DataFrame:
        """The write log of the predictions table. Rows with the same ``write_seq`` are duplicates."""
        return self._read("prediction_writes", WRITE_SCHEMA)

    @property
    def stored(self) -> DataFrame:
        """The snapshot of the band-keyed table before the first logged write."""
        return self._read("stored_predictions", STORED_SCHEMA)

    @property
    def models_path(self) -> str:
        return self.path("model_bundles")

    def current_model(self) -> SeverityModel:
        return load_current(self.spark, self.models_path)

    def releases(self) -> list[SeverityModel]:
        return load_releases(self.spark, self.models_path)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
