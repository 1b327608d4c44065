"""Where derived tables live and how they are built once and reused.

Jobs write their tables under one root folder. By default the root lies in
the cluster's shared scratch folder, the one named by ``spark.checkpoint.dir``,
so that every executor can read what another wrote and a lost executor never
takes a table with it. A ``Warehouse`` builds each derived table once per Spark
application and state of the source folder, then serves it by reading the
stored Parquet back, which also cuts the lineage of long plans. When a file of
the source folder is added, removed or rewritten, tables are built anew.
"""

from __future__ import annotations

import hashlib
import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from editwars.sources import tables as raw
from editwars.sources.sinks import VersionedTable, folder_state

# (application id, table folder) -> source files it was built from, and folder of that version.
_BUILT: dict[tuple[str, str], tuple[frozenset, str]] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share "
                           "or pass an explicit table root")
    return folder


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Table root for one source folder inside the shared folder."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "editwars-tables", digest)


class Warehouse:
    """Stored tables derived from the raw tables of one dump folder."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root or default_root(spark, source_dir)
        self._app = spark.sparkContext.applicationId

    def raw(self, name: str) -> DataFrame:
        """A raw input table of the source folder."""
        return raw.read_table(self.spark, self.source_dir, name)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def holds(self, name: str) -> bool:
        """Whether table ``name`` was built in this application from the source files as they are now."""
        built = _BUILT.get((self._app, self.path(name)))
        return built is not None and built[0] == folder_state(self.spark, self.source_dir)

    def ensure(self, name: str, write: Callable[[str], None], rebuild: bool = False,
               versioned: bool = True) -> str:
        """Build table ``name`` with ``write(folder)`` unless built in this application from the same source files.

        Every build writes a new version folder (``v=N``) of the table, so a
        rebuild never deletes files that an earlier, still lazy, result reads;
        readers of the table see the newest version. Returns its folder. With
        ``versioned=False`` the table keeps one folder that ``write`` updates
        in place.
        """
        key = (self._app, self.path(name))
        if rebuild or not self.holds(name):
            state = folder_state(self.spark, self.source_dir)
            target = self.path(name)
            if versioned:
                versions = VersionedTable(self.spark, self.path(name)).versions()
                target = os.path.join(self.path(name), f"v={versions[-1] + 1 if versions else 0}")
            write(target)
            _BUILT[key] = state, target
        return _BUILT[key][1]

    def stored(self, name: str, build: Callable[[], DataFrame], rebuild: bool = False) -> DataFrame:
        """Table ``name``: built and written on first use (or when asked), then read back."""
        folder = self.ensure(name, lambda path: build().write.mode("overwrite").parquet(path), rebuild)
        return self.spark.read.parquet(folder)
