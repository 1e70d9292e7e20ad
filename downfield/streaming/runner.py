"""Shared streaming infrastructure: sources, checkpoints, state tables and the foreachBatch sink.

Late data is never dropped, so no job sets a watermark. Jobs whose per-key state could grow without
bound keep it in a persisted table rather than in Spark's state store. That table is updated with
regular joins and aggregations, which distribute a hot key across many tasks.
"""

import contextlib
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from downfield.runtime import files
from downfield.sources.intake import Intake, resumable_folder
from downfield.sources.keyed_table import KeyedTable
from downfield.sources.schemas import SCHEMAS
from downfield.sources.tables import Sources, require_table_path

log = logging.getLogger(__name__)

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamOptions:
    """State location, trigger and cleanup settings for a streaming job.

    Attributes:
        work_dir: Directory for checkpoints and tables. A later run with the same directory resumes
            where the previous one finished or was interrupted. If unset, the job uses a default
            directory and resumes unless a source file was replaced or a static table has changed.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all new files.
        poll_seconds: Trigger interval for polling for new files until the query is stopped. By
            default, the job exits after processing all available files.
        start_over: Start with empty state instead of resuming from the default directory.
        tidy: Delete table versions written by this run once they are superseded.
    """

    work_dir: str | None = None
    files_per_batch: int | None = None
    poll_seconds: int | None = None
    start_over: bool = False
    tidy: bool = False


DEFAULT_STREAM_OPTIONS = StreamOptions()


def get_min_season(batch_df: DataFrame) -> int | None:
    """Return the earliest season in a batch, used to prune earlier seasons from table reads."""
    return batch_df.agg(F.min("season")).first()[0]


@contextlib.contextmanager
def computed_once(rows: DataFrame) -> Iterator[int]:
    """Cache a DataFrame for reuse within a batch, yield its row count, and unpersist it on exit."""
    try:
        yield rows.persist().count()
    finally:
        rows.unpersist()


class StreamRun:
    """A single run of a job with streaming `feeds`, `static` lookup tables and `job_params`."""

    def __init__(
        self,
        job_name: str,
        sources: Sources,
        options: StreamOptions,
        feeds: Sequence[str],
        static: Sequence[str] = (),
        job_params: object = None,
    ):
        self.spark = sources.spark
        self.data_dir = sources.data_dir
        self.options = options
        allows_new_files = dict.fromkeys(feeds, True) | dict.fromkeys(static, False)
        self.folder = resumable_folder(
            sources,
            job_name,
            options.work_dir,
            job_params,
            may_add=allows_new_files,
            start_over=options.start_over,
        )
        if options.work_dir:
            self._warn_if_stale(Intake(sources, self.folder, allows_new_files))

    def _warn_if_stale(self, intake: Intake) -> None:
        """Warn if any source files were replaced; otherwise record the current files.

        Replaced files are never reprocessed, so the old record is kept and every run warns.
        """
        if replaced_files := intake.replaced():
            log.warning(
                "%s may hold stale rows, as %d landed file(s) were replaced, such as %s. "
                "Choose a new work_dir to take them in.",
                self.folder,
                len(replaced_files),
                replaced_files[0],
            )
        else:
            intake.record()

    def path(self, *parts: str) -> str:
        """Return a path under the job's working directory."""
        return files.join(self.folder, *parts)

    def feed(self, table_name: str) -> DataFrame:
        """Read a raw table as a file stream, using its declared schema."""
        path = require_table_path(self.spark, self.data_dir, table_name)
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if self.options.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.options.files_per_batch)
        if not files.is_directory(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        season_key: str | None = None,
    ) -> KeyedTable:
        """Return the named state table in the job's working directory."""
        path, tidy = self.path(name), self.options.tidy
        return KeyedTable(
            self.spark, path, schema, keys, season_key=season_key, tidy=tidy
        )

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `handler` with each non-empty micro-batch and its table version, starting at 1.

        Each batch is read once and in full, regardless of how `handler` uses it. The last batch
        may be replayed after a restart. Replays are idempotent as long as `handler` writes with the
        given version and reads any table it updates with `before=version`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with computed_once(batch_df) as row_count:
                if row_count:
                    handler(batch_df, batch_id + 1)

        self.run_queries(
            {
                "updates": stream_df.writeStream.outputMode("update").foreachBatch(
                    process_batch
                )
            }
        )

    def run_queries(self, writers: Mapping[str, DataStreamWriter]) -> None:
        """Run the named queries concurrently until all terminate. If one fails, stop them all."""
        poll_seconds = self.options.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        queries = []
        try:
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", self.path("checkpoints", name)
                )
                queries.append(checkpointed_writer.trigger(**trigger).start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
