"""Publish records from CSV files as the files arrive."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadband.jobs.publishing import send_records
from roadband.reports.deliveries import MANIFEST_SCHEMA, manifest
from roadband.sources import records
from roadband.sources.csv_files import (
    FILE_KEY,
    SKIPPED_FILE_SCHEMA,
    DropFolder,
    parse_micro_batch,
    build_skipped_file_records,
)
from roadband.sources.folders import BatchOutput
from roadband.sources.logs import MessageSink, ProducerBatch, Source
from roadband.streaming.job import RunningStream, StreamJob
from roadband.workspace import cached


class FilePublisher(StreamJob):
    """Publishes each new file's valid records to the message log once and writes invalid records to ``rejects``.

    The source is a drop folder or a table of files, and the batch limit counts files. The result is a manifest.
    Files skipped by a drop folder's stream are detected by listing the folder. They are rejected with the next batch,
    and until then appear in the manifest with a null ``batch_no``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, destination: MessageSink
    ) -> None:
        super().__init__(spark, folder)
        self.destination = destination
        self.rejects = BatchOutput(spark, f"{folder}/rejects", records.REJECT_SCHEMA)
        self.manifest = BatchOutput(spark, f"{folder}/manifest", MANIFEST_SCHEMA)
        # The producer ID distinguishes this checkpoint's batches from those earlier checkpoints wrote to the same log.
        self._sender = self.manifest.location.setting("sender", uuid.uuid4().hex)
        self._passed_over = BatchOutput(
            spark, f"{folder}/passed-over", SKIPPED_FILE_SCHEMA
        )
        self._source = None

    def start(self, source: Source, *args, **kwargs) -> RunningStream:
        self._source = source
        return super().start(source, *args, **kwargs)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        records_df = parse_micro_batch(batch_df)
        if isinstance(self._source, DropFolder):
            records_df = records_df.unionByName(
                build_skipped_file_records(
                    self._newly_passed_over(self._source, batch_no)
                )
            )
        with cached(records.validate_records(records_df)) as validated_df:
            self.rejects.write(records.rejects(validated_df), batch_no)
            send_records(
                validated_df,
                self.destination,
                once_as=ProducerBatch(self._sender, batch_no),
            )
            self.manifest.write(manifest(validated_df), batch_no)

    def read(self) -> DataFrame:
        if not isinstance(self._source, DropFolder):
            return self.manifest.read()
        pending_df = manifest(
            records.validate_records(
                build_skipped_file_records(self._not_yet_set_aside(self._source))
            )
        )
        return self.manifest.read().unionByName(pending_df, allowMissingColumns=True)

    def _not_yet_set_aside(self, folder: DropFolder) -> DataFrame:
        return folder.passed_over().join(
            self._passed_over.read(), FILE_KEY, "left_anti"
        )

    def _newly_passed_over(self, folder: DropFolder, batch_no: int) -> DataFrame:
        """Return newly skipped files, persisting the list first so that a retried batch rejects the same files."""
        self._passed_over.write(
            self._not_yet_set_aside(folder), batch_no, even_if_empty=False
        )
        return self._passed_over.read_batch(batch_no)
