"""Binary files that tasks write to and read from the shared folder.

A task writes under a name of its own and reports it in its output rows. Only
the rows of tasks that succeeded reach the table of files, so what a failed or
repeated attempt left behind is never read.
"""

from __future__ import annotations

import os
import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark import TaskContext


def create(folder: str, kind: str) -> tuple[str, BinaryIO]:
    """A new file in ``folder`` (path or URI) for this task attempt: its URI and its stream."""
    uri = os.path.join(folder, f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.{kind}")
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    return uri, system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def read(uri: str) -> BinaryIO:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
