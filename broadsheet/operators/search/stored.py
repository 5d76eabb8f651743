"""Block-wise reads of vectors that are written once to the shared scratch directory for use by many tasks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

from broadsheet.sources.locations import Location
from broadsheet.sources.scratch import shared_folder

_READ_BUFFER_BYTES = 2**20


def readable_in_tasks(spark: SparkSession) -> bool:
    """Return whether Arrow can open the scratch directory. It cannot if only Hadoop supports the file system."""
    try:
        fs, path = FileSystem.from_uri(Location(spark, shared_folder(spark)).uri())
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def read_blocks(uris: Iterable[str], batch_size: int) -> Iterator[pa.Table]:
    """Stream Parquet files as tables of at most `batch_size` rows."""
    for fs, path in map(FileSystem.from_uri, uris):
        with fs.open_input_file(path) as source:
            parquet_file = pq.ParquetFile(
                source, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False
            )
            for batch in parquet_file.iter_batches(batch_size, use_threads=False):
                yield pa.Table.from_batches([batch])
