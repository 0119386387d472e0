"""Reading tables, staging results in the shared folder, and opening files from tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text of each document, a null text as an empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it from there: later steps
    don't compute it again, and a lost executor costs no more than its own task."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], most: int) -> DataFrame:
    """doc_id, text and the label ``columns`` of at most ``most`` of ``docs``, chosen by a hash of their ids.

    Labels of other documents don't count towards ``most``. A null label leaves its document
    out. However often an id is repeated, it has one row, with the smallest of its labels and
    texts; a null text counts as empty.
    """
    marks = labels.dropna(subset=["doc_id", *columns]).groupBy("doc_id").agg(F.min(F.struct(*columns)).alias("marks"))
    known = docs.select("doc_id").distinct().join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    known = known.select(F.col("doc_id").alias("_id"), "marks.*")
    rows = texts(docs).join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    return rows.groupBy("doc_id", *columns).agg(F.min("text").alias("text"))


def slices(values: list[str], most_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts have about ``most_chars`` characters
    together, so that word lists of a whole Arrow batch never lie in memory at once."""
    start = size = 0
    for i, value in enumerate(values):
        size += len(value)
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(values):
        yield start, len(values)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def open_output(uri: str):
    """A new file in a folder that all executors share; missing folders are made."""
    system, path = _locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    system, path = _locate(uri)
    return system.open_input_file(path)


def spread(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Rows that each stand for a file, dealt one to a task."""
    rows = list(rows)
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), schema)
