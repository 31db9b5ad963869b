"""Session helpers.

Grouped pandas operators run this package's functions in Python workers on the executors.
``ship_package`` makes the package importable there by adding a zip of it to the session
(``SparkContext.addPyFile``), once per Spark context, whatever the caller's working folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_lock = threading.Lock()
_shipped: set[str] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def _zip_package() -> str:
    pkg = _package_dir()
    parent = os.path.dirname(pkg)
    out_dir = tempfile.mkdtemp(prefix="auspex-pyfiles-")
    target = os.path.join(out_dir, "auspex.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target


def ship_package(spark: SparkSession) -> None:
    """Make ``auspex`` importable in the session's Python workers (idempotent)."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        sc.addPyFile(_zip_package())
        _shipped.add(key)


def ship_for(df: DataFrame) -> DataFrame:
    """Ship the package to the workers of ``df``'s session and return ``df`` unchanged."""
    ship_package(df.sparkSession)
    return df


SLOT = "_slot"


def apply_per_group(df: DataFrame, keys: list[str], fn, schema) -> DataFrame:
    """``groupBy(keys).applyInPandas(fn, schema)`` for compute-heavy groups, spread over
    the cluster's full parallelism.

    Model fitting is heavy in CPU but light in bytes, so adaptive execution would
    coalesce its small shuffle into a few partitions and fit many series one after another
    in one task. Rows are therefore placed by a slot derived from the group keys with an
    explicit partition count, which adaptive execution keeps as asked and which is never
    mistaken for an existing partitioning. Grouping by the keys plus their slot forms the
    same groups and needs no further shuffle; the slot column reaches ``fn`` and is
    ignored there."""
    spark = df.sparkSession
    # A few long series can dominate; several slots per core balance the load.
    parts = max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
    )
    slotted = ship_for(df).withColumn(
        SLOT, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(parts))
    )
    return slotted.repartition(parts, SLOT).groupBy(*keys, SLOT).applyInPandas(fn, schema)
