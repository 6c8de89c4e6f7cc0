"""A Spark data sink that writes every row as a file of its own.

Rows have ``file_name`` (which may contain folders) and ``content``. The target is any
folder URI that PyArrow's filesystems reach: local or mounted disks, HDFS, S3, GCS.
Each task writes into a hidden folder and gives its files their real names only after its
last row, so a failed or repeated task leaves no half-written file. A job that fails takes
back the files of all its tasks, even of those that were stopped while they named theirs.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from ..session import ship_package


#: How the list of a task's files ends: their hidden names and their real ones.
_NAMES = ".names"


class FileWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder
        self.hidden = f".{uuid.uuid4().hex}"

    def _target(self) -> tuple[fs.FileSystem, str, str]:
        """The filesystem, the folder in it, and the job's hidden folder there."""
        files, root = fs.FileSystem.from_uri(self.folder)
        return files, root, os.path.join(root, self.hidden)

    def begin(self) -> None:
        """Make the hidden folder. Only the job does that: without it no task can write any more."""
        files, _, working = self._target()
        files.create_dir(working, recursive=True)

    def write(self, iterator: Iterator[RecordBatch]) -> WriterCommitMessage:
        files, root, working = self._target()
        attempt, hidden, folders, done = uuid.uuid4().hex, {}, set(), []
        try:
            for batch in iterator:
                for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                    path = os.path.join(root, name)
                    hidden[path] = os.path.join(working, f"{attempt}-{len(hidden)}")
                    with files.open_output_stream(hidden[path]) as out:
                        out.write(content.as_buffer())
            with files.open_output_stream(os.path.join(working, f"{attempt}{_NAMES}")) as out:
                out.write(json.dumps({os.path.basename(at): path for path, at in hidden.items()}).encode())
            for path in list(hidden):
                parent = os.path.dirname(path)
                if parent not in folders:
                    files.create_dir(parent, recursive=True)
                    folders.add(parent)
                files.move(hidden[path], path)
                del hidden[path]
                done.append(path)
        except BaseException:
            _remove(files, [*hidden.values(), *done])
            raise
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _, working = self._target()
        files.delete_dir(working)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _, working = self._target()
        stopped = f"{working}-stopped"
        # Tasks may still run; from here on they find neither their files nor a place for new ones.
        files.move(working, stopped)
        left = {info.base_name for info in files.get_file_info(fs.FileSelector(stopped))}
        for names in (name for name in left if name.endswith(_NAMES)):
            with files.open_input_stream(os.path.join(stopped, names)) as source:
                named = json.loads(source.read() or b"{}")
            _remove(files, (path for at, path in named.items() if at not in left))
        files.delete_dir(stopped)


def _remove(files: fs.FileSystem, paths) -> None:
    for path in paths:
        if files.get_file_info(path).type == fs.FileType.File:
            files.delete_file(path)


class FileSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: StructType, overwrite: bool) -> FileWriter:
        writer = FileWriter(self.options["path"])
        writer.begin()
        return writer


def write_files(rows: DataFrame, folder: str) -> None:
    """Write each row of ``file_name, content`` as a file in ``folder``; null contents give empty files."""
    spark = rows.sparkSession
    ship_package(spark)
    spark.dataSource.register(FileSink)
    rows.selectExpr("file_name", "coalesce(content, cast('' as binary)) AS content").write.format(FileSink.name()).mode("append").save(folder)
