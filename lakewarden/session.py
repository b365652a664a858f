"""Where jobs keep their working tables, and how tables are located.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``, or into the warehouse folder if none is named. Both
are folders that all machines reach; a job never uses a machine-local one,
because every executor must see what another one wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else one in the warehouse; checkpoints go there too."""
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value:
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    if not context.getCheckpointDir():
        context.setCheckpointDir(value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/lakewarden/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
