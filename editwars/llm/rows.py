"""Numbers that tell rows apart where ids are missing or repeated, and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from editwars.warehouse import shared_dir

ROW_ID = "_row_id"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number for each row; a table that already has them is returned as it is.

    The numbers depend on how the rows are dealt to tasks, so they are stored
    before anything joins on them.
    """
    return docs if ROW_ID in docs.columns else docs.withColumn(ROW_ID, F.monotonically_increasing_id()).checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back, so that plans know their size."""
    path = f"{shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
