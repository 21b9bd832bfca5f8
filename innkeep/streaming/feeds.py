"""Change feeds read as streams, and the replay-safe sink layout the stream jobs share.

Feeds are Parquet files read with their declared schema. Each micro-batch's output goes to its
own folder ``epoch=<batch id>`` written in overwrite mode, so a batch that is replayed after a
failure rewrites exactly the same folder and nothing is duplicated. Readers take either all
epochs (append-style sinks) or the latest one (snapshot sinks).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innkeep.schema import ALL_TABLES


def _source_path(path: str) -> str:
    """A streaming file source reads folders. A single file is addressed as a one-name glob,
    which the source accepts."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet") and not any(ch in path for ch in "{}[]*?"):
        head = path.rstrip("/")[: -len(name)]
        return f"{head}{{{name}}}"
    return path


def read_feed(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed at ``path`` (a Parquet file or a folder of them) as a stream, in file order."""
    reader = spark.readStream.schema(ALL_TABLES[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_source_path(path))


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:012d}"


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))


def read_all_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Every epoch folder below ``root`` as one table (without the epoch column)."""
    df = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/epoch=*")
    return df.drop("epoch")


def latest_epoch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest epoch written below ``root``, or the highest ``before`` another (None if there is none)."""
    try:
        epochs = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/epoch=*")
    except AnalysisException:
        return None
    epochs = epochs if before is None else epochs.where(F.col("epoch") < before)
    return epochs.select(F.max("epoch")).first()[0]


def epochs_before(spark: SparkSession, root: str, epoch: int | None = None) -> DataFrame:
    """The rows of every epoch below ``root``, or of those before ``epoch``, with the epoch that wrote them in
    ``at``. Epochs up to the last compaction come from its table; folders that aren't needed are pruned."""
    rows = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/epoch=*")
    rows = rows.withColumnRenamed("epoch", "at").withColumn("at", F.col("at").cast("bigint"))
    rows = rows if epoch is None else rows.where(F.col("at") < epoch)
    compacted = latest_epoch(spark, f"{root}_compacted", epoch)
    if compacted is None:
        return rows
    return rows.where(F.col("at") > compacted).unionByName(spark.read.parquet(epoch_path(f"{root}_compacted", compacted)))


def write_compacted(rows: DataFrame, root: str, epoch: int) -> None:
    """Writes what ``epochs_before`` gave as one table, which stands for all epochs up to ``epoch``."""
    write_epoch(rows, f"{root}_compacted", epoch)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    epoch = latest_epoch(spark, root)
    if epoch is None:
        raise FileNotFoundError(f"no completed epoch below {root}")
    return spark.read.parquet(epoch_path(root, epoch))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def distinct_changes(df: DataFrame) -> DataFrame:
    """One row per seq: replayed copies share a seq."""
    return df.dropDuplicates(["seq"])
