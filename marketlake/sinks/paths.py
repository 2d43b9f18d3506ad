"""Folder addresses as Spark writes them, opened from Python code on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arrow_uri(path: str) -> str:
    """A path as Arrow's file systems name it.

    Spark reaches S3 by the schemes ``s3a`` and ``s3n``, Arrow by ``s3``; a
    path without a scheme is a local one.
    """
    scheme, mark, rest = path.partition("://")
    if not mark:
        local = path.removeprefix("file:")
        return "file://" + (local if local.startswith("/") else f"/{local}")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"


def open_folder(path: str):
    """The Arrow file system of a path, and the path within it."""
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(arrow_uri(path))
    return filesystem, inner.rstrip("/")
