"""A log of numbered entries on shared storage, to which several writers can append.

Every entry is one small JSON file named by its number. A writer prepares its work, then
creates the file of the next number. That succeeds for one writer only; the others read
what was appended, put their work right and try the number after it. Entries never
change, so a reader keeps those that it has read.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedFiles:
    """The few calls on Hadoop's file systems that Spark's own readers and writers lack."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names(self, folder: str) -> list[str]:
        """Names of what a folder holds; none when it doesn't exist."""
        at = self._path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(at)] if self._fs.exists(at) else []

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Create a file with ``text``, whole or not at all; False if it exists already."""
        target = self._fs.makeQualified(self._path(path))
        draft = self._fs.makeQualified(self._path(f"{target.getParent()}/.draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        try:
            self._publish(draft, target)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            return False
        finally:
            self._fs.delete(draft, False)

    def _publish(self, draft, target) -> None:
        if target.toUri().getScheme() == "file":
            # A rename would replace the other writer's file here; a new link can't.
            at = self._jvm.java.nio.file.Paths.get
            self._jvm.java.nio.file.Files.createLink(at(target.toUri()), at(draft.toUri()))
        else:
            options = self._jvm.org.apache.hadoop.fs.Options
            keep = self._jvm.java.lang.reflect.Array.newInstance(options.Rename.NONE.getClass(), 0)
            self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf).rename(draft, target, keep)


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self.path, self.files = path.rstrip("/"), SharedFiles(spark, path)
        self._known: list[dict] = []

    def entries(self) -> list[dict]:
        """All entries in order."""
        held = {n for n in self.files.names(self.path) if n.endswith(".json") and not n.startswith(".")}
        while (name := self._name(len(self._known) + 1)) in held:
            self._known.append(json.loads(self.files.read(f"{self.path}/{name}")))
        return list(self._known)

    def append(self, number: int, entry: dict) -> bool:
        """Append the entry as ``number``, counted from 1; False if another one has it."""
        return self.files.create(f"{self.path}/{self._name(number)}", json.dumps(entry))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:012d}.json"
