"""Binary file I/O from within tasks, for formats that Spark has no writer for."""

import hashlib
import re
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from wordloom.sources.storage import HadoopPath


class SharedFolder:
    """A directory that every executor can access through PyArrow: a shared mount, HDFS, S3 or GCS.

    Files are content-addressed and written atomically, so task retries are idempotent. A file is
    considered committed only once a table committed by Spark references it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._uri = re.sub(r"^s3[an]:", "s3:", HadoopPath(spark, path).uri())

    def put(self, content: bytes, suffix: str) -> str:
        """Write a file and return its name."""
        fs, folder = pyarrow.fs.FileSystem.from_uri(self._uri)
        name = hashlib.sha256(content).hexdigest()[:32] + suffix
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, f"{folder}/{name}")
        return name

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, folder = pyarrow.fs.FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{folder}/{name}")
