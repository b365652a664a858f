"""Run history kept current from the stream of run start and end events.

Per execution the state is its latest start and latest end by ``seq``,
exactly the aggregation of the batch job, so the result does not depend on
where the stream is cut into batches. Each micro-batch emits the executions
it changed; they are upserted by writing them as the batch's own partition
of a change table (rewriting that partition if the batch is replayed after a
failure), and the current history is the newest row of every execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.plans.runs import HISTORY_COLUMNS, history_from_state, run_state
from lakewarden.sources.sinks import replace_partitions

BATCH_COLUMN = "_batch"


def run_history_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    history_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 4,
) -> None:
    """Consume every run event file not yet processed and upsert the changed runs, then stop."""
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source_dir)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        rows = history_from_state(changed).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        replace_partitions(rows, history_dir, [BATCH_COLUMN])

    query = (
        run_state(events)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The current history: the newest upserted row of every execution."""
    changes = spark.read.parquet(history_dir)
    payload = [c for c in HISTORY_COLUMNS if c != "execution_id"]
    return (
        changes.groupBy("execution_id")
        .agg(F.max_by(F.struct(*payload), BATCH_COLUMN).alias("_row"))
        .select("execution_id", *[F.col(f"_row.{c}").alias(c) for c in payload])
    )
