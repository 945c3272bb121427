"""Path operations on the session's file system: local, HDFS or an object store."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory path, accessed via the Hadoop FileSystem API so it resolves the same on every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def pattern(self) -> str:
        """Return the URI with glob metacharacters escaped, since Spark readers treat paths as globs."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_complete(self) -> bool:
        """Check whether this directory has the success marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def holds_only_output(self) -> bool:
        """Check whether this path is missing or its only visible entries are part files and partition directories."""

        def count_matches(glob: str) -> int:
            return len(
                self._system.globStatus(
                    Location(self._spark, f"{self.pattern()}/{glob}")._path
                )
                or ()
            )

        return not self.exists() or (
            not self.is_file()
            and count_matches("[^_.]*") == count_matches("{part-*,[^_.]*=*}")
        )

    def entries(self) -> Iterator[str]:
        """Lazily yield entry names, skipping those Spark treats as hidden. A missing directory yields nothing."""
        if not self.exists():
            return
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def first_entry(self) -> str | None:
        return next(self.entries(), None)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.createNewFile(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def hand_over(self, target_dir: "Location") -> None:
        """Move the part files of a completed write to `target_dir`, which must be on the same file system."""
        for name in list(self.entries()):
            if not self._system.rename((self / name)._path, (target_dir / name)._path):
                raise OSError(f"{self / name} could not be moved to {target_dir}")

    def session_folder(self, prefix: str) -> "Location":
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique temporary subdirectory that is deleted on success and kept for recovery on failure."""
        temp_dir = self._new_folder(prefix)
        yield temp_dir
        self._system.delete(temp_dir._path, True)

    def _new_folder(self, prefix: str) -> "Location":
        subdir = self / f"{prefix}_{uuid4().hex}"
        subdir.make_folder()
        return subdir
