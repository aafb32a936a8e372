"""Report sinks: append to the count and catalog tables, replace snapshots.

A :class:`Target` names where rows go: a JDBC table, a catalog table, or a
folder of files.  Reports append (a rerun appends again, as the count table
is a time series of runs); snapshots replace the previous run's output.

An append can carry a run id.  Its rows then form a partition of their own, and
a retry under the same id replaces them, so a run that broke off leaves no row
twice.  Published snapshots are folders of their own behind a small pointer
file that is switched last: readers see the old result or the new one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNT_COLUMNS = ["code", "warn_count", "error_count", "created_time", "process_status"]
CATALOG_COLUMNS = ["busi_code", "busi_desc", "sys_code"]
RUN_COLUMN = "run_id"
POINTER = "_current"


@dataclass
class Target:
    """Where a table lives: ``jdbc_url`` + ``table``, a catalog ``table``, or a ``path``."""

    table: str | None = None
    path: str | None = None
    format: str = "parquet"
    jdbc_url: str | None = None
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000
    num_partitions: int | None = None

    def append(self, df: DataFrame, run_id: str | None = None) -> None:
        """Add rows; with ``run_id``, in place of those an earlier attempt of that run added.

        Give all runs of a table an id or none.  JDBC tables take no id: Spark
        cannot replace single rows there.
        """
        if run_id is not None:
            self._replace_run(df.withColumn(RUN_COLUMN, F.lit(run_id)))
        elif self.jdbc_url is not None:
            out = df if self.num_partitions is None else df.coalesce(self.num_partitions)
            props = {"batchsize": str(self.batch_size), **self.properties}
            out.write.jdbc(self.jdbc_url, self.table, mode="append", properties=props)
        elif self.path is not None:
            df.write.mode("append").format(self.format).save(self.path)
        elif self.table is not None:
            df.write.mode("append").saveAsTable(self.table)
        else:
            raise ValueError("target names no table or path")

    def _replace_run(self, df: DataFrame) -> None:
        if self.jdbc_url is not None:
            raise ValueError("a JDBC table cannot replace the rows of a run")
        if self.path is not None:
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(self.format).partitionBy(
                RUN_COLUMN).save(self.path)
        elif self.table is None:
            raise ValueError("target names no table or path")
        elif not df.sparkSession.catalog.tableExists(self.table):
            df.write.format(self.format).partitionBy(RUN_COLUMN).saveAsTable(self.table)
        else:
            # Inserts heed the session's setting only; without it they would empty the table first.
            conf, name = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
            before = conf.get(name)
            conf.set(name, "dynamic")
            try:
                df.write.mode("overwrite").insertInto(self.table)
            finally:
                conf.set(name, before)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url is not None:
            return spark.read.jdbc(self.jdbc_url, self.table, properties=self.properties)
        if self.path is not None:
            return spark.read.format(self.format).load(self.path)
        return spark.table(self.table)


def append_counts(df: DataFrame, target: Target, run_id: str | None = None) -> None:
    """Insert the five count columns; the table's id is left to the database."""
    target.append(df.select(*COUNT_COLUMNS), run_id)


def append_catalog(df: DataFrame, target: Target, run_id: str | None = None) -> None:
    """Insert the three catalog columns, without deduplication across runs."""
    target.append(df.select(*CATALOG_COLUMNS), run_id)


def replace_snapshot(df: DataFrame, path: str, format: str = "parquet",
                     partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever a previous run left there."""
    writer = df.write.mode("overwrite").format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish_snapshot(df: DataFrame, path: str, format: str = "parquet",
                     partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new version of the table at ``path``; returns the version's folder.

    Read it with :func:`read_snapshot`.  ``df`` may read the current version.
    Older versions stay for those still reading them; remove them by age.
    """
    version = f"version-{uuid.uuid4().hex}"
    replace_snapshot(df, f"{path.rstrip('/')}/{version}", format, partition_by)
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    written = hadoop.Path(folder, f"_{version}")
    out = files.create(written, True)
    try:
        out.write(bytearray(version, "ascii"))
    finally:
        out.close()
    # Renaming over the old pointer is one step on file systems with atomic renames.
    context = hadoop.FileContext.getFileContext(files.getUri(), files.getConf())
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    context.rename(files.makeQualified(written), files.makeQualified(hadoop.Path(folder, POINTER)), overwrite)
    return f"{path.rstrip('/')}/{version}"


def read_snapshot(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The table that :func:`publish_snapshot` last completed at ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    pointer = hadoop.Path(hadoop.Path(path), POINTER)
    stream = pointer.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).open(pointer)
    try:
        version = bytes(stream.readAllBytes()).decode("ascii")
    finally:
        stream.close()
    return spark.read.format(format).load(f"{path.rstrip('/')}/{version}")


def read_count_history(spark: SparkSession, target: Target | DataFrame) -> DataFrame:
    """Stored count rows without the row id; duplicates from reruns stay."""
    df = target if isinstance(target, DataFrame) else target.read(spark)
    return df.select(*[F.col(c) for c in COUNT_COLUMNS])
