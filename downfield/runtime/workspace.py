"""Scratch, snapshot and output directories on the cluster's shared storage.

The shared directory is set by `spark.checkpoint.dir`. It holds intermediate tables, so that they
survive executor loss, and is the default location for job output.
"""

import dataclasses
import hashlib
import json
import logging
import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from downfield.runtime import files

log = logging.getLogger(__name__)

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the library's root directory on shared storage.

    The shared directory is required except in local mode, which falls back to the warehouse
    directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not base_dir and sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    return files.join(
        base_dir or spark.conf.get("spark.sql.warehouse.dir"), "downfield"
    )


def resolve_job_dir(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    output_dir: str | None,
    *params: object,
) -> str:
    """Return `output_dir` if given, otherwise the job's default output directory.

    The default is the same for every run of the job with the same `data_dir` and `params`.
    """
    job_dir = output_dir or _get_default_dir(
        spark, files.join("output", job_name), data_dir, *params
    )
    log.info("%s keeps its output in %s", job_name, job_dir)
    return str(job_dir)


def resolve_snapshot_dir(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> str:
    """Return `snapshot_dir` if given, otherwise a default for `data_dir`, stable across runs."""
    return str(snapshot_dir or _get_default_dir(spark, "snapshots", data_dir))


def _get_default_dir(
    spark: SparkSession, subdir: str, data_dir: str, *params: object
) -> str:
    source_uri = files.qualify_path(spark, data_dir)
    serialized_params = (
        json.dumps(param, default=_canonicalize_param) for param in params
    )
    digest = hashlib.sha256(
        "\n".join([source_uri, *serialized_params]).encode()
    ).hexdigest()[:16]
    return files.join(
        get_shared_dir(spark), subdir, f"{digest}-{posixpath.basename(source_uri)}"
    )


def _canonicalize_param(choice: object) -> object:
    """Convert a dataclass, iterable or other parameter to a canonical JSON-serializable form."""
    if dataclasses.is_dataclass(choice):
        return dataclasses.asdict(choice)
    return list(choice) if isinstance(choice, Iterable) else str(choice)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    return _create_managed_scratch_dir(spark)[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage so it is computed once, and truncate its lineage.

    Unlike a cache, the written table survives executor loss, and unlike a checkpoint it supports
    column pruning and row group skipping.
    """
    return files.write_table(df, create_scratch_dir(df.sparkSession))


class IterationCheckpointer:
    """Checkpoints iterative state, where each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._previous: files.ManagedDirectory | None = None

    def materialize(self, state_df: DataFrame) -> DataFrame:
        """Materialize the new state, then delete the previous checkpoint."""
        path, checkpoint_dir = _create_managed_scratch_dir(state_df.sparkSession)
        materialized_df = files.write_table(state_df, path)
        if self._previous:
            self._previous.remove()
        self._previous = checkpoint_dir
        return materialized_df


def _create_managed_scratch_dir(
    spark: SparkSession,
) -> tuple[str, files.ManagedDirectory]:
    path = files.join(get_shared_dir(spark), "scratch", uuid.uuid4().hex)
    scratch_dir = files.ManagedDirectory(spark, path)
    scratch_dir.remove_at_exit()
    return path, scratch_dir
