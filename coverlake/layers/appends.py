"""Idempotent appends to tables written by both streaming jobs and full refreshes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.runtime import Run, cached, timestamp
from coverlake.schemas import LINEAGE
from coverlake.storage import Table


def append_unseen(table: Table, rows: DataFrame, run: Run) -> None:
    """Append ``rows`` to ``table``, deduplicating against earlier runs on the lineage columns."""
    if not table.exists() or table.has_applied(run.id):
        table.append(rows, run.id)
    else:
        with cached(rows):
            # Filtering on load time lets Parquet skip nearly all existing rows for a recent batch.
            min_loaded_at = rows.agg(F.min("_loaded_at")).first()[0] or datetime.max
            existing_df = table.read().filter(
                F.col("_loaded_at") >= timestamp(min_loaded_at)
            )
            table.append(
                rows.join(existing_df, list(LINEAGE), "left_anti").select(rows.columns),
                run.id,
            )
