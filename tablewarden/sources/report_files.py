"""Read and write folders that hold one `<report_id>.json` file per scan report."""

import itertools
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import regexp_extract_or_null, null_to_empty
from tablewarden.functions.times import from_epoch
from tablewarden.sources import files
from tablewarden.sources.scratch import scratch_path

_SUFFIX = ".json"
_BYTES_PER_TASK = 32 * 1024 * 1024
_NAMES_PER_PAGE = 50_000

# Estimated cost of opening a file. Spark's 4 MiB default would fit only a few reports per task.
_FILE_OPEN_COST_BYTES = 16 * 1024


def write_report_files(reports: DataFrame, folder: str) -> None:
    """Write each report body unchanged to its own UTF-8 file. Null bodies become empty files.

    Spark's writers don't support custom file names, so tasks write the files directly. Each file
    is renamed into place only once complete, and task retries are idempotent.
    """
    files.make_folder(reports.sparkSession, folder)
    uri = _to_arrow_uri(reports.sparkSession, folder)
    suffix = _SUFFIX

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        for batch in batches:
            for report_id, body in zip(batch["report_id"].to_pylist(), batch["body"]):
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{report_id}{suffix}")
            yield batch.select(["report_id"])

    bodies = reports.select(
        "report_id", null_to_empty("body").cast("binary").alias("body")
    )
    bodies.mapInArrow(write_partition, "report_id bigint").write.format("noop").mode(
        "append"
    ).save()


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per report file: `report_id`, `received_at`, `body` and `file_name`.

    `received_at` is the file's modification time. For non-numeric file names, the id is a hash of
    the name and modification time, so a scanner can reuse one name for all its reports. `body` is
    null if the file isn't valid UTF-8.
    """
    if not files.is_folder(spark, folder):
        raise FileNotFoundError(f"The scan report folder {folder} doesn't exist")
    empty_reports = _list_empty_reports(spark, folder).withColumn("body", F.lit(""))
    non_empty_reports = (
        _small_file_reader(spark)
        .format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
        .filter(F.col("length") > 0)
        .select(
            F.substring_index("path", "/", -1).alias("file_name"),
            F.unix_millis("modificationTime").alias("modified"),
            F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        )
    )
    return empty_reports.unionByName(non_empty_reports).select(
        _report_id(F.col("file_name"), F.col("modified")).alias("report_id"),
        from_epoch(F.col("modified").cast("decimal(18,0)") / 1000).alias("received_at"),
        "body",
        "file_name",
    )


def _small_file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that limits each task to `_BYTES_PER_TASK` of files, or one larger file.

    A file scan is partitioned using the config of the session that created it, so this reader
    uses a separate session to avoid affecting the caller's other scans.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", _BYTES_PER_TASK)
    session.conf.set("spark.sql.files.openCostInBytes", _FILE_OPEN_COST_BYTES)
    return session.read


def _list_empty_reports(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte report files, which Spark's file sources skip.

    Iterates over the folder listing lazily and writes the matches to scratch storage in pages.
    """
    filesystem, hadoop_path = files.get_fs_and_path(spark, folder)
    statuses = filesystem.listStatusIterator(hadoop_path)

    def iter_empty_files() -> Iterator[dict]:
        while statuses.hasNext():
            status = statuses.next()
            if status.getLen() == 0 and status.isFile():
                name = status.getPath().getName()
                yield {"file_name": name, "modified": status.getModificationTime()}

    path = scratch_path(spark, "empty-reports")
    files.make_folder(spark, path)
    for page in itertools.batched(iter_empty_files(), _NAMES_PER_PAGE):
        spark.createDataFrame(pa.Table.from_pylist(page)).coalesce(1).write.parquet(
            path, "append"
        )
    empty_files = spark.read.schema("file_name string, modified bigint").parquet(path)
    return empty_files.filter(F.col("file_name").rlike(rf"(?s)\A[^._].*\{_SUFFIX}\z"))


def _report_id(file_name: Column, modified: Column) -> Column:
    parsed_id = regexp_extract_or_null(
        file_name, r"\A(0|-?[1-9][0-9]*)\.json\z"
    ).try_cast("bigint")
    return F.coalesce(parsed_id, F.xxhash64(file_name, modified))


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to a URI that PyArrow accepts."""
    return re.sub(
        r"^file:", "", re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, path))
    )
