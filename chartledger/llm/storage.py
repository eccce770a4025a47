"""Direct access to shared storage from within a Spark task."""

from os.path import abspath
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem, LocalFileSystem


def open_storage(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style location (a mounted path, HDFS, S3 or GCS) to a PyArrow file system and path."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(), abspath(location.removeprefix("file:"))
    encoded_suffix = quote(location.removeprefix(scheme), safe=":/@")
    return FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + encoded_suffix)
