"""Session-level helpers: time zone, output locations, checkpoints and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import sys
import tempfile
import uuid
import zipfile
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the root folder for the tables this package writes.
WAREHOUSE_CONF = "adpulse.warehouse.dir"


def ensure_utc(spark: SparkSession) -> None:
    """All post and airing times are UTC; calendar days and hours are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``adpulse.warehouse.dir``, else the SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def source_tag(tables_dir: str) -> str:
    """Short stable tag of an input folder, so outputs built from different inputs never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]


def output_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of the written table ``name`` derived from the inputs in ``tables_dir``."""
    return f"{warehouse_root(spark)}/adpulse/{source_tag(tables_dir)}/{name}"


def local_context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions raise instead of returning a context
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local run that names none uses a folder inside the warehouse; on a cluster that could
    be a folder of one machine, so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = local_context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        if context is not None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{warehouse_root(spark)}/_checkpoints"
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable shared folder to write to."""
    root = checkpoint_root(spark)
    context = local_context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


class ScratchFolder:
    """A new folder in the shared checkpoint folder, for a table that a run needs for a while."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete this folder; its name is new, so nothing else can be in it."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and continue from the copy.

    Used where one expensive intermediate (such as the parsed archive) feeds several
    branches of a plan: each branch then reads the stored rows instead of recomputing
    them, and the lineage is cut, so a lost executor does not replay the whole parse.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def share_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Tasks import the functions they run.  When the package lies in a folder (and was not
    itself handed to Spark as a zip file), its source is sent to the executors once for
    each application.
    """
    context = local_context(spark)
    root = Path(__file__).resolve().parent
    if context is None or not root.is_dir() or context.applicationId in _shared:
        return
    _shared.add(context.applicationId)
    archive = Path(tempfile.mkdtemp(prefix="adpulse-code-")) / "adpulse_code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    context.addPyFile(str(archive))


_shared: set[str] = set()


def ship_with_tasks(*modules: ModuleType | str | None) -> None:
    """Send the code of these modules with each task that calls into them.

    Python functions run by tasks (pandas UDFs, ``mapInPandas``) are normally found on
    the executors by importing their module; registering the module here serialises
    its code with the task instead, so the package need not be installed on every
    executor.
    """
    from pyspark import cloudpickle

    for module in modules:
        if isinstance(module, str):
            module = sys.modules.get(module)
        if module is None or module.__name__ in ("builtins", "__main__"):
            continue
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
