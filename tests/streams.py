"""Test helpers for supplying input to streaming jobs and simulating failures."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import REVIEW_SCHEMA, create_df


class FileStreamSource:
    """A Parquet input directory and the streaming DataFrame that reads it."""

    def __init__(self, spark, input_dir, schema=REVIEW_SCHEMA):
        input_dir.mkdir()
        self._spark = spark
        self._schema = schema
        self.path = str(input_dir)
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def receive(self, *rows):
        create_df(self._spark, self._schema, rows).coalesce(1).write.parquet(
            self.path, mode="append"
        )


def crash_and_resume(job):
    """Fail after a micro-batch is written but before its checkpoint commit, then restart the job."""

    def store_and_fail(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, store=store_and_fail).catch_up()
    return job.catch_up()


def count_state_rows(job) -> int:
    """Process all available input and return the total row count across the state stores."""
    query = job.start(availableNow=True)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
