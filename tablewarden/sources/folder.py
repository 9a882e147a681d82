"""A folder of input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewarden.company import COMPANY
from tablewarden.runtime import files

_SUFFIX = ".parquet"

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
_BYTES_PER_BATCH = 256 * 2**30

# Explicit schemas avoid a schema inference job and are required for streaming reads.
INPUT_SCHEMAS: dict[str, StructType | str] = {
    **{table.name: table.struct for table in COMPANY},
    "department_inserts": "row_id bigint, batch_id bigint, department_name string",
    "employee_inserts": (
        "row_id bigint, batch_id bigint, first_name string, last_name string, department_id bigint"
    ),
    "salary_inserts": (
        "row_id bigint, batch_id bigint, sent_at timestamp_ntz, employee_id bigint, salary string"
    ),
    "delete_requests": (
        "request_id bigint, requested_at timestamp_ntz, department_id bigint, employee_id bigint"
    ),
    "script_lines": "script_id bigint, line_no bigint, line string",
    "dump_lines": "db_id bigint, dump_no bigint, line_no bigint, line string",
    "calc_requests": "request_id bigint, requested_at timestamp_ntz, caller_id bigint, body string",
    "calc_forms": "form_id bigint, operation string, numbers_text string",
    "host_files": "file_id bigint, host string, path string, content string",
}


class InputFolder(Mapping[str, DataFrame]):
    """A read-only mapping from table name to DataFrame for the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in INPUT_SCHEMAS:
            reader = reader.schema(INPUT_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __contains__(self, name: object) -> bool:
        return files.exists(self.spark, self.path(str(name)))

    def __iter__(self) -> Iterator[str]:
        names = sorted(files.list_names(self.spark, self.folder))
        return (name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{_SUFFIX}"

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, picking up both existing and newly added files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}{_SUFFIX}}}")
