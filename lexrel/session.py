"""Session settings and the shared work folder that jobs write their stage outputs to.

Stage outputs and lineage cuts go under the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach. Only a local-mode session with
no such setting gets a fresh folder of its own, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins with measured
# sizes, coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (one entry per word for the vector ingest) lives in RocksDB on local
    # disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# HotSpot leaves a method of more than 8000 bytes of bytecode interpreted unless the JVM
# runs with this flag. The fused (whole-stage) code of the export parser is larger than
# that, so without the flag it runs several times slower than it could.
HUGE_METHOD_FLAG = "-XX:-DontCompileHugeMethods"
# Largest generated method Spark fuses into one stage when huge methods stay
# interpreted: HotSpot's own limit, so a larger stage runs unfused but compiled.
JIT_METHOD_LIMIT = "8000"
HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def compiles_huge_methods(spark: SparkSession) -> bool:
    """True when the JVMs that run tasks were started with `HUGE_METHOD_FLAG`."""
    key = "spark.driver.extraJavaOptions" if _is_local(spark) else "spark.executor.extraJavaOptions"
    return HUGE_METHOD_FLAG in (spark.sparkContext.getConf().get(key, "") or "")


def codegen_conf(spark: SparkSession) -> dict[str, str]:
    """Code-generation settings for stages with large generated methods.

    Empty when the task JVMs compile huge methods or the session already caps fused
    methods itself; otherwise caps them at HotSpot's limit.
    """
    if compiles_huge_methods(spark) or spark.conf.get(HUGE_METHOD_LIMIT_CONF) != "65535":
        return {}
    return {HUGE_METHOD_LIMIT_CONF: JIT_METHOD_LIMIT}


@contextmanager
def scoped_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set runtime SQL options for the duration of a block, then restore the old values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options the jobs assume; returns the session."""
    for key, value in {**RECOMMENDED_CONF, **codegen_conf(spark)}.items():
        spark.conf.set(key, value)
    return spark


# Optional session setting: a subfolder of the checkpoint folder for this run's outputs.
# Stage tables are shared by every run that uses the same subfolder (or none).
WORK_SUBDIR_CONF = "spark.lexrel.workSubdir"


def _checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="lexrel-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage outputs: the session's checkpoint folder, or the
    subfolder of it named by `spark.lexrel.workSubdir`.

    If the session names no checkpoint folder, a local-mode session gets a new private
    one (set as its checkpoint folder); a cluster session must name one.
    """
    root = _checkpoint_root(spark)
    sub = spark.conf.get(WORK_SUBDIR_CONF, None)
    return f"{root}/{sub.strip('/')}" if sub else root


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work root for one run of one job."""
    return f"{work_root(spark)}/lexrel-{label}-{uuid.uuid4().hex[:12]}"


# Drops the shuffle files of a query when it ends. Otherwise they stay until the driver's JVM
# collects its garbage, and a job of many written steps holds those of all steps at once.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write `df` to `path` (failing if it exists) and return the table read back.

    The returned DataFrame's lineage starts at the written files, so a lost executor
    re-reads them instead of recomputing every earlier stage. Nothing reads the shuffle files
    of the write again, so they are dropped with it.
    """
    with scoped_conf(df.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
