"""Shared scratch space where jobs materialize intermediate tables to truncate lineage."""

import re
import tempfile
import threading
import uuid
import weakref
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from cotaste.sources import filesystem
from cotaste.sources.tables import empty_dataframe

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Result = TypeVar("Result")

_PROCESS_FOLDER = f"cotaste-{uuid.uuid4().hex}"
_created_process_folders: set[str] = set()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Materialized DataFrames (plain scans of immutable files) and their lazily cached row counts.
_materialized_counts: weakref.WeakKeyDictionary[DataFrame, int | None] = (
    weakref.WeakKeyDictionary()
)
_scratch_folders: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)

# Per-session reference counts for ``short_lived_shuffles``, and exit stacks to restore the setting.
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_exit_stacks: dict[SparkSession, ExitStack] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cotaste-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_process_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder. It is deleted on process exit."""
    folder = f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}"
    if folder not in _created_process_folders:
        filesystem.make_temporary_folder(spark, folder)
        _created_process_folders.add(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{_scratch_scope.get() or _get_process_folder(spark)}/{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of the named output under ``output_dir``, defaulting to scratch space."""
    return f"{(output_dir or new_scratch_path(spark)).rstrip('/')}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block and delete it on exit.

    Results must be written or collected inside the block, as DataFrames may read the folder.
    """
    folder = new_scratch_path(spark)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        filesystem.remove(spark, folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it completes.

    Otherwise they remain until JVM garbage collection, so iterative jobs can fill the disk.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            exit_stack = _cleanup_exit_stacks[spark] = ExitStack()
            exit_stack.enter_context(
                session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
            )
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                _cleanup_exit_stacks.pop(spark).close()


def mark_materialized(rows: DataFrame) -> DataFrame:
    """Mark ``rows`` as a cheap scan of immutable files, so that ``materialize`` skips it."""
    _materialized_counts.setdefault(rows, None)
    return rows


def get_materialized_count(rows: DataFrame) -> int | None:
    """Return the row count, cached on first use, or None if ``rows`` is not materialized."""
    if rows in _materialized_counts and _materialized_counts[rows] is None:
        _materialized_counts[rows] = rows.count()
    return _materialized_counts.get(rows)


def _scratch_writer(rows: DataFrame) -> DataFrameWriter:
    # Dictionary-encoding IDs slows the write by 25%; it only pays off for string columns.
    has_strings = any(dtype == "string" for _, dtype in rows.dtypes)
    return rows.write.option("parquet.enable.dictionary", has_strings)


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size stats.
    An already materialized DataFrame is returned unchanged, so operators can call this on any
    input they read more than once. The table is partitioned by ``split_by``, if given.
    Upstream shuffle files are deleted as soon as the write completes.
    """
    if rows in _materialized_counts:
        return rows
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    writer = _scratch_writer(rows)
    with short_lived_shuffles(rows.sparkSession):
        (writer.partitionBy(split_by) if split_by else writer).parquet(path)
    table = mark_materialized(spark.read.schema(rows.schema).parquet(path))
    _scratch_folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables written by ``materialize``. They must not be read afterwards."""
    for table in tables:
        filesystem.remove(table.sparkSession, _scratch_folders.pop(table))


def materialize_split(rows: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` in one pass, returning those where ``flag_col`` is true and the rest."""
    spark = rows.sparkSession
    schema = rows.drop(flag_col).schema
    path = new_scratch_path(spark)
    flagged = rows.withColumn("chosen", col(flag_col).eqNullSafe(True)).drop(flag_col)
    with short_lived_shuffles(spark):
        _scratch_writer(flagged).partitionBy("chosen").parquet(path)

    def read_partition(folder: str) -> DataFrame:
        if not filesystem.exists(spark, folder):
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(folder)

    return mark_materialized(read_partition(f"{path}/chosen=true")), mark_materialized(
        read_partition(f"{path}/chosen=false")
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], parallelism: int = 4
) -> list[Result]:
    """Run independent steps concurrently so that short stages don't leave cores idle."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
