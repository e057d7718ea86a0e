"""Reading and writing own file formats in the folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI such as
    ``file:``, ``hdfs:``, ``s3:`` or ``gs:``."""
    if uri.startswith("file:"):
        uri = re.sub("^file:/*", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(uri: str, suffix: str) -> tuple[fs.FileSystem, str]:
    """A new file name in a folder, which is made if it is missing.

    Every attempt of a task writes files of its own. Only those that the
    table of written files names count, so a repeated task does no harm.
    """
    system, path = open_folder(uri)
    system.create_dir(path, recursive=True)
    return system, f"{path}/{uuid.uuid4().hex}{suffix}"
