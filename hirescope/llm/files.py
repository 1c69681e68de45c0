"""Files of formats that Spark has no writer or byte-range reader for.

Tasks write to the shared folder of the session.  Every attempt of a task uses a name
of its own, and only names that Spark has collected from finished tasks are read, so
tasks that are lost or run twice leave no trace in the result.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from hirescope.session import fresh_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for files of one job, as a URI."""
    path = fresh_dir(spark, name)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def _system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def attempt_file(folder: str, ending: str) -> str:
    """A name that no other attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def open_output(uri: str) -> object:
    system, path = _system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str) -> object:
    """A readable file that can seek."""
    system, path = _system(uri)
    return system.open_input_file(path)
