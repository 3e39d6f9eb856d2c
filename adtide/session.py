"""Session-level helpers: UTC handling, input tables and output locations.

Outputs never overwrite anything: every job run writes into a fresh folder under the
shared folder named by ``spark.checkpoint.dir`` (or a root the caller passes), so a
lost executor or a rerun cannot clobber a previous result, and readers of an older
run keep a consistent view. ``checkpoint()`` uses the same shared folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Render and truncate instants in UTC, which every report day is defined in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_json_rules(spark: SparkSession) -> None:
    """Read JSON objects that repeat a member name; the last one counts, as in most readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a private folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="adtide-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, unused folder for one run of ``job``."""
    base = (root or f"{shared_dir(spark)}/adtide").rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def publish(spark: SparkSession, job: str, run: str, root: str | None = None) -> None:
    """Make ``run`` the current output of ``job``. Call it once all tables of the run are written.

    Adds one row to a small table beside the runs, so readers see either the old or the new
    run as a whole.
    """
    now = _dt.datetime.now(_dt.timezone.utc)
    row = spark.createDataFrame([(run, now)], "run string, published_at timestamp")
    row.coalesce(1).write.mode("append").parquet(_published(spark, job, root))


def current_run(spark: SparkSession, job: str, root: str | None = None) -> str | None:
    """The folder that holds the current tables of ``job``; null before its first run."""
    path = _published(spark, job, root)
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).selectExpr("max_by(run, published_at)").first()[0]


def _published(spark: SparkSession, job: str, root: str | None) -> str:
    return f"{(root or f'{shared_dir(spark)}/adtide').rstrip('/')}/{job}/published"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of an extract folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  rebalance: bool = True) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    The folder must not exist yet; partition columns come back last, so the caller's
    column order is restored. Without ``rebalance``, each task writes a file per partition
    value where it is, which suits few values and rows too wide to shuffle.
    """
    if partition_by and rebalance:
        # Rebalance lets adaptive execution cluster rows of one partition value into few
        # files while still splitting a value too large for one task.
        df = df.hint("rebalance", *partition_by)
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
    # With the schema given, a table without rows (and so without files) reads back too.
    back = df.sparkSession.read.schema(nullable(df.schema)).parquet(path)
    return back.select(*[back[c].cast(nullable(df.schema[c].dataType)).alias(c)
                         for c in df.columns])


def nullable(t: T.DataType) -> T.DataType:
    """The same type with every nested field, element and value nullable."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(nullable(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(nullable(t.keyType), nullable(t.valueType), True)
    return t


def ship_by_value(module) -> None:
    """Serialise a module's functions by value, so Python workers need not import it.

    Used for the few Arrow-batch helpers that run inside tasks; the executors then
    need only PySpark and PyArrow, not this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
