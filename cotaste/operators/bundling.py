"""Packing many small rows into compressed bundles to reduce shuffle size."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cotaste.kernels.bundles import pack_bundles, unpack_bundles


def bundle_by_target(df: DataFrame, target: str, by: str) -> DataFrame:
    """Pack each task's rows into a few ``target, bundle`` rows per ``target``, a non-negative int.

    A shuffle compresses rows in arrival order. Sorting on the id column ``by`` and using a columnar
    layout compresses much better. ``unpack_bundles`` restores the rows after the shuffle.
    """
    return df.mapInArrow(
        partial(pack_bundles, target, by), f"{target} int, bundle binary"
    )


def repartition_bundled(df: DataFrame, n_parts: int, *keys: str, by: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``n_parts`` partitions, using ``bundle_by_target``."""
    with_partition_id = df.withColumn(
        "_part", pmod(xxhash64(*keys), lit(n_parts)).cast("int")
    )
    shuffled = bundle_by_target(with_partition_id, "_part", by).repartitionById(
        n_parts, "_part"
    )
    return shuffled.mapInArrow(unpack_bundles, with_partition_id.schema).drop("_part")
