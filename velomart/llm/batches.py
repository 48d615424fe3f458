"""How whole texts go to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task sends to Python at a time.  Texts may be long, and several copies of a batch are held.
TEXTS_IN_BATCH = 1000


def of_texts(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send rows to Python in batches that suit whole texts."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_IN_BATCH))
    return docs
