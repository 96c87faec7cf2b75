"""Versions of fitted models on shared storage, one of them in use.

A version is a folder that nobody changes once it is published. Publishing creates one empty
marker file whose name holds a running number and the version; the highest number is in use. As
a store creates a file either wholly or not at all, a job that looks up the version in use finds
the old one or the new one, complete in either case, whenever it looks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class ModelRegistry:
    """The versions under one folder, which jobs of several applications may share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def new_version(self, tag: str = "models") -> str:
        """A name for a new version; tag tells what it belongs to."""
        return f"{tag}-{uuid.uuid4().hex[:12]}"

    def folder(self, version: str) -> str:
        """Where the files of a version are, or are to be written before it is published."""
        return f"{self.root}/versions/{version}"

    def published(self) -> list[str]:
        """All versions that have been put in use, in that order."""
        markers = self._path("published")
        store = markers.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in store.listStatus(markers)] if store.exists(markers) else []
        return [n.partition(".")[2] for n in sorted(names)]

    def current(self, tag: str = "") -> str | None:
        """The version in use, or the latest one that belongs to tag; None if there is none."""
        return next((v for v in reversed(self.published()) if not tag or v.startswith(f"{tag}-")), None)

    def publish(self, version: str) -> None:
        """Put a completely written version in use; an earlier one may be published again to go back to it."""
        marker = self._path("published", f"{len(self.published()) + 1:09d}.{version}")
        store = marker.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(self.spark._jvm.org.apache.hadoop.fs.Path(self.folder(version))):
            raise FileNotFoundError(f"version {version} has no files in {self.root}")
        store.createNewFile(marker)
