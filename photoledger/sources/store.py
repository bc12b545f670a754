"""Versioned Parquet tables with an atomic switch.

Plain Parquet has no MERGE, and overwriting a path while reading it destroys the data. The store
therefore never rewrites a folder in place: every write goes to a new folder, and a table's
current state is named by its newest manifest, a small text file listing the folders that make up
the table. A write that fails leaves the old manifest, so the stored table is never lost.

- ``replace`` writes a whole new version (the merged post table).
- ``append`` writes only the new rows and adds their folder to the manifest (image rows are never
  changed once written).
- ``seed`` starts a table from an existing folder without copying it.
- ``write`` and ``switch`` are the two halves of ``replace``, for tables that are checked in between.
- ``remove_replaced`` deletes this run's own folders that no table uses any more.
- ``replace_buckets`` rewrites only some hash buckets of a bucketed table (each bucket is its own
  folder in the manifest), so a small update to a large table rewrites only what it touches.

Manifests are numbered and created with ``overwrite=False``, so two writers cannot both switch
the same version. The store assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from photoledger import schemas


class TableStore:
    """Tables under one root folder: ``<root>/<name>/_manifests/<n>.txt`` and data folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}  # folders that this object wrote, by table
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._jvm = jvm
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ manifests

    def _manifest_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_manifests"

    def _versions(self, name: str) -> list[int]:
        path = self._Path(self._manifest_dir(name))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            stem = status.getPath().getName()
            if stem.endswith(".txt") and stem[:-4].isdigit():
                out.append(int(stem[:-4]))
        return sorted(out)

    def version(self, name: str) -> int:
        """Number of the current manifest (0 for a table that does not exist)."""
        versions = self._versions(name)
        return versions[-1] if versions else 0

    def folders(self, name: str, version: int | None = None) -> list[str]:
        """Data folders of the current version, or of an earlier one."""
        v = self.version(name) if version is None else version
        if v == 0:
            return []
        stream = self._fs.open(self._Path(f"{self._manifest_dir(name)}/{v:08d}.txt"))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        try:
            line = reader.readLine()
            while line is not None:
                if line.strip():
                    lines.append(line.strip())
                line = reader.readLine()
        finally:
            reader.close()
        return lines

    def _write_text(self, path, text: str) -> None:
        out = self._fs.create(path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _switch(self, name: str, folders: list[str], expected: int) -> None:
        """Publish a new manifest; fails if another writer switched the table meanwhile.

        The manifest is written and closed under a name that readers ignore, then renamed without
        replacing anything. A write that fails leaves the current version as it was.
        """
        target = self._Path(f"{self._manifest_dir(name)}/{expected + 1:08d}.txt")
        draft = self._Path(f"{self._manifest_dir(name)}/_draft-{uuid.uuid4().hex}")
        self._write_text(draft, "\n".join(folders) + "\n")
        options = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf).rename(draft, target, options)

    # ------------------------------------------------------------ public API

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def seed(self, name: str, path: str) -> None:
        """Start ``name`` from an existing Parquet folder or file, without copying it."""
        self._switch(name, [path], self.version(name))

    def read(self, name: str, schema=None, buckets=None, version: int | None = None) -> DataFrame:
        """The current version of ``name`` (or an earlier one) with its fixed schema; with ``buckets``,
        only the folders of those buckets of a bucketed table."""
        folders = self.folders(name, version)
        if buckets is not None:
            wanted = {int(b) for b in buckets}
            folders = [f for f in folders if _bucket_of(f) in wanted]
        schema = schema or schemas.BY_NAME.get(name)
        if not folders:
            if schema is None:
                raise KeyError(f"table {name!r} has no data in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*folders)

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/data-{uuid.uuid4().hex}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and switch to it after the write succeeds."""
        expected = self.version(name)
        return self.switch(name, self.write(name, df), expected)

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of ``name`` that readers do not see before ``switch``."""
        folder = self._new_folder(name)
        df.write.mode("errorifexists").parquet(folder)
        self._written.setdefault(name, []).append(folder)
        return folder

    def switch(self, name: str, folder: str, expected: int) -> DataFrame:
        """Make ``folder`` the whole of ``name``, if its version is still ``expected``."""
        self._switch(name, [folder], expected)
        return self.read(name)

    def remove_replaced(self, name: str) -> None:
        """Delete the versions of ``name`` that this object wrote and has since replaced. Call it when
        nothing reads them any more; tables and folders from elsewhere stay."""
        current = set(self.folders(name))
        for folder in self._written.pop(name, []):
            if folder in current:
                self._written.setdefault(name, []).append(folder)
            else:
                self._fs.delete(self._Path(folder), True)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``name`` without touching stored rows. Appending no rows
        leaves the table's version unchanged."""
        expected = self.version(name)
        current = self.folders(name)
        folder = self._new_folder(name)
        df.write.mode("errorifexists").parquet(folder)
        if self.spark.read.schema(df.schema).parquet(folder).limit(1).count() == 0:
            self._fs.delete(self._Path(folder), True)  # the empty folder this call just wrote
            return self.read(name, None if current else df.schema)
        self._written.setdefault(name, []).append(folder)
        self._switch(name, current + [folder], expected)
        return self.read(name, None if name in schemas.BY_NAME else df.schema)

    def share(self, name: str, source: str) -> None:
        """Make ``name`` a new version holding exactly the folders of ``source``. Folders are never
        changed once written, so sharing them is safe; later writes to either table go elsewhere."""
        self._switch(name, self.folders(source), self.version(name))

    def setting(self, key: str, default: str) -> str:
        """A value fixed for the life of the store: the first call records ``default``, later calls
        (also after a restart) return the recorded value."""
        path = self._Path(f"{self.root}/_settings/{key}.txt")
        if not self._fs.exists(path):
            self._write_text(path, str(default))
        stream = self._fs.open(path)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            return reader.readLine().strip()
        finally:
            reader.close()

    def replace_buckets(self, name: str, df: DataFrame, buckets) -> None:
        """Replace buckets ``buckets`` of ``name`` with the rows of ``df`` (which must hold only
        rows of those buckets, in column ``BUCKET``); other buckets keep their folders."""
        expected = self.version(name)
        touched = {int(b) for b in buckets}
        keep = [f for f in self.folders(name) if _bucket_of(f) not in touched]
        folder = self._new_folder(name)
        # one writing task per bucket, so each bucket is one folder of few files
        df.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
        written = []
        for status in self._fs.listStatus(self._Path(folder)):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith(f"{BUCKET}="):
                written.append(f"{folder}/{leaf}")
        self._written.setdefault(name, []).extend(written)
        self._switch(name, keep + sorted(written), expected)


BUCKET = "url_bucket"


def _bucket_of(folder: str) -> int | None:
    leaf = folder.rstrip("/").rsplit("/", 1)[-1]
    if leaf.startswith(f"{BUCKET}="):
        return int(leaf.split("=", 1)[1])
    return None
