"""Call a model from the executors for every row of a DataFrame."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from reelmark.models.base import Model
from reelmark.sources import schemas
from reelmark.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

OUTCOME_FIELDS = {
    "failed_call": schemas.INT,
    "error_kind": schemas.STRING,
    "error_message": schemas.STRING,
    "latency_ms": schemas.LONG,
}
_MAX_LOGGED_MESSAGES = 10


class ModelCall(NamedTuple):
    """A per-row model call. ``ask(client, row)`` returns the value of the output column."""

    column: str
    data_type: DataType
    ask: Callable[[Any, dict[str, Any]], Any]


def call_model(df: DataFrame, model: Model, calls: Sequence[ModelCall]) -> DataFrame:
    """Run ``calls`` in order for each row, appending their output columns and ``OUTCOME_FIELDS``.

    Each call can read the results of earlier calls. An exception stops the calls for that row only: the
    remaining output columns are null, ``failed_call`` is the call's 1-based index, and ``error_kind`` and
    ``error_message`` hold the exception's class name and message. Failures are counted and logged.

    The calls run eagerly and their results are materialized, so downstream actions cannot repeat them.
    """
    result_fields = {call.column: call.data_type for call in calls} | OUTCOME_FIELDS
    result_schema = to_arrow_schema(schemas.build_schema(**result_fields))

    def process_row(client: Any, row: dict[str, Any]) -> dict[str, Any]:
        start_time = time.monotonic()
        for call_number, call in enumerate(calls, 1):
            try:
                row[call.column] = call.ask(client, row)
            except Exception as error:
                message = str(error).encode(errors="replace").decode()
                row.update(
                    failed_call=call_number,
                    error_kind=type(error).__name__,
                    error_message=message,
                )
                break
        row["latency_ms"] = int((time.monotonic() - start_time) * 1000)
        return row

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = model.connect()
        with ThreadPoolExecutor(model.max_in_flight) as pool:
            map_fn = pool.map if model.max_in_flight > 1 else map
            for batch in batches:
                results = list(
                    map_fn(lambda row: process_row(client, row), batch.to_pylist())
                )
                result_batch = pa.RecordBatch.from_pylist(results, result_schema)
                yield pa.record_batch(
                    batch.columns + result_batch.columns,
                    batch.schema.names + result_schema.names,
                )

    # Calls are slow and rows are small, so the partition count must not be derived from the input size.
    num_partitions = model.workers or df.sparkSession.sparkContext.defaultParallelism
    pending_df = df.repartition(num_partitions, *df.columns).mapInArrow(
        process_partition, schemas.extend_schema(df.schema, **result_fields)
    )
    result_df, metrics = materialize_with_metrics(
        pending_df, asked=F.count("*"), failed=F.count("failed_call")
    )
    if metrics["failed"]:
        log.warning(
            "%s failed for %d of %d rows",
            model.name,
            metrics["failed"],
            metrics["asked"],
        )
        error_counts = (
            result_df.dropna(subset="failed_call")
            .groupBy("error_kind", "error_message")
            .count()
        )
        for kind, message, count in error_counts.orderBy(F.desc("count")).take(
            _MAX_LOGGED_MESSAGES
        ):
            log.warning("%d times %s: %s", count, kind, message)
    return result_df
