"""A directory of named tables and the checkpoints of the streams that write to them."""

import logging
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from coverlake.runtime import run_concurrently, new_scratch_path
from coverlake.session import with_job_settings
from coverlake.storage.files import FileSystem
from coverlake.storage.table import Table

REPORT_LOGGER = logging.getLogger("coverlake.reports")
MAX_LOGGED_REPORT_ROWS = 50


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = with_job_settings(spark)
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return the table ``name``, escaped so that data-derived names stay under the root."""
        if name not in self._tables:
            dir_name = quote(name, safe="").replace(".", "%2E")
            self._tables.setdefault(name, self._open(name, f"{self.root}/{dir_name}"))
        return self._tables[name]

    def table_names(self) -> list[str]:
        """Return the names of all tables that have been written."""
        dir_names = FileSystem(self.spark, self.root).names(f"{self.root}/[!_]*")
        return [name for name in map(unquote, dir_names) if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the table ``name``."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        self.table(name).replace(df, batch_id)
        return self.read(name)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Store a report table and log its first rows if ``REPORT_LOGGER`` is enabled for INFO."""
        stored_df = self.store(name, df)
        if REPORT_LOGGER.isEnabledFor(logging.INFO):
            preview = (
                stored_df.limit(MAX_LOGGED_REPORT_ROWS)
                .toPandas()
                .to_string(index=False)
            )
            REPORT_LOGGER.info("%s\n%s", name, preview)
        return stored_df

    def report_all(self, reports: Mapping[str, DataFrame]) -> None:
        """Compute and store several reports concurrently."""
        run_concurrently(
            self.spark, *(partial(self.report, *report) for report in reports.items())
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the stream ``stream_name``."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def _open(self, name: str, path: str) -> Table:
        return Table(self.spark, path)
