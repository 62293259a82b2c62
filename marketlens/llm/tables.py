"""Reading the text tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import free_finished_shuffles, new_work_dir

BATCH_ROWS = 1_000  # texts that a task passes to Python at a time, at most


def keep_batches_small(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS``: texts are long, and a task holds
    each batch several times over."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator use column names that begin with ``_`` for itself.

    Such columns of the caller's table are put aside under other names and come back as they were.
    """

    @wraps(operator)
    def run(*args, **options):
        table = next(a for a in args if isinstance(a, DataFrame))
        aside = {c: f"caller_column_{i}" for i, c in enumerate(table.columns) if c.startswith("_")}

        def given(value):
            if value is table:
                return table.withColumnsRenamed(aside)
            return aside.get(value, value) if isinstance(value, str) else value

        found = operator(*map(given, args), **{name: given(value) for name, value in options.items()})
        return found.withColumnsRenamed({there: name for name, there in aside.items()})

    return run


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    keep_batches_small(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written below the cluster's shared folder and read back.

    Later steps then neither repeat the work nor depend on executors that may be lost,
    and Spark knows the table's size when it chooses how to join it.
    """
    keep_batches_small(df.sparkSession)
    return StepTable(df, label).rows


class StepTable:
    """One step's rows, written as by :func:`stored`, that can be deleted once no later step reads them."""

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        free_finished_shuffles(self._spark)
        self._path = f"{new_work_dir(self._spark, label)}/rows"
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def delete(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """``doc_id, label`` of the documents that may be learned from, one row each.

    Null ids and labels are left out; of several labels of one document the largest counts.
    """
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(name).isNotNull() & ~held_out())
            .groupBy("doc_id").agg(F.max(name).cast("int").alias("label")))
