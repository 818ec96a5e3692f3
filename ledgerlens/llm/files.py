"""Files in the shared folder, opened from Spark tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI lies in, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def new_file(folder: str, ending: str) -> str:
    """A new name in ``folder``, so that a repeated task never writes to a file of its first try."""
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def remove_folder(folder: str) -> None:
    """Remove a folder that this run has made."""
    system, path = file_system(folder)
    if system.get_file_info(path).type == fs.FileType.Directory:
        system.delete_dir(path)
