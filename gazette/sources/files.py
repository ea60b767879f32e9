"""Opening files by URI inside Spark tasks.

Sources that must stream a file (a zip member, a hash of a large file) open
it from the task by path, so no file passes through the Spark driver and no
file size limit of the ``binaryFile`` source applies.
"""

from __future__ import annotations

import re
from typing import BinaryIO
from urllib.parse import unquote, urlparse


def open_uri(uri: str) -> BinaryIO:
    """A seekable binary stream of a local, ``file:`` or Hadoop-style URI."""
    if uri.startswith("file:"):
        return open(unquote(urlparse(uri).path), "rb")
    if "://" not in uri:
        return open(uri, "rb")
    from pyarrow import fs

    uri = re.sub("^s3[an]://", "s3://", uri)  # Spark's names of the same store
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def relative_to(path: str, root: str) -> str:
    """``path`` below ``root``, where both may carry a scheme."""
    root_path = urlparse(root).path if ":" in root.split("/", 1)[0] else root
    root_path = root_path.rstrip("/") + "/"
    full = unquote(urlparse(path).path) if ":" in path.split("/", 1)[0] else path
    at = full.find(root_path)
    return full[at + len(root_path):] if at >= 0 else full
