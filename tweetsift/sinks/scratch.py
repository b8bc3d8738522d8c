"""Fresh output locations under the cluster's shared checkpoint folder.

Jobs that write and read back (self-checking runs, staged lineage cuts)
need a folder every executor can reach. The session's
``spark.checkpoint.dir`` names that shared folder on a cluster; each call
here returns a new, unique subfolder of it, so runs never collide and never
touch a folder they did not create.

Only when a local session has no checkpoint folder at all (as in tests) is
one created under the machine's temporary directory and registered with the
session. A cluster session without one is refused: a machine-local folder
is not visible to the executors.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI: without a scheme it lies in the session's
    default file system; with one it stays as it is."""
    if "://" in path:
        return path.rstrip("/")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = hadoop_path.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()
    # Hadoop writes file:/x where the URI form is file:///x.
    return re.sub(r"^(\w+):/(?!/)", r"\1:///", uri).rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The URI of the session's shared checkpoint folder, set up if the
    session has none."""
    configured = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return qualified(spark, configured)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs that write and read back need it"
        )
    local = tempfile.mkdtemp(prefix="tweetsift-")
    spark.sparkContext.setCheckpointDir(local)
    return qualified(spark, local)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """The URI of a new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new folder of the shared work space and read it
    back, so that later steps do not repeat the earlier ones."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
