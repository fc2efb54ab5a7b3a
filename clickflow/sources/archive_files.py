"""Which files make up an archive.

An archive is a folder of Parquet files.  Until files are merged, all of them
count.  Each merge adds a numbered list under ``_versions``: the folders below
``_merged`` that hold merged rows, and the files they replace.  A reader takes
the newest list once, so it sees an hour's old files or its merged ones, never
both.  Files written later are on no list and count as well, so writers
need not know about merging.  Spark's own readers skip folders with a leading
underscore.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow import workspace

MERGED = "_merged"
VERSIONS = "_versions"


@dataclass
class FileVersion:
    """A list of merged folders and replaced files, by paths below the archive."""

    number: int = 0
    merged: list[str] = field(default_factory=list)
    replaced: set[str] = field(default_factory=set)


def newest_version(spark: SparkSession, path: str) -> FileVersion:
    """The newest list of an archive; the empty version 0 if nothing was ever merged."""
    number, text = workspace.newest_list(spark, f"{path.rstrip('/')}/{VERSIONS}")
    kept = json.loads(text) if text else {"merged": [], "replaced": []}
    return FileVersion(number, kept["merged"], set(kept["replaced"]))


def commit(spark: SparkSession, path: str, version: FileVersion) -> None:
    """Make ``version`` the newest one in a single step."""
    text = json.dumps({"merged": version.merged, "replaced": sorted(version.replaced)})
    workspace.add_list(spark, f"{path.rstrip('/')}/{VERSIONS}", version.number, text)


def unit(file: str) -> str:
    """What a merge replaces: a micro-batch's own folder, as a replayed batch
    writes it anew under other file names, else the file."""
    folder = file.rsplit("/", 1)[0]
    return folder if folder.rsplit("/", 1)[-1].startswith("FromOffset=") else file


def files(spark: SparkSession, path: str, version: FileVersion) -> dict[str, list[tuple[str, int]]]:
    """The files that count, as ``(path below the archive, bytes)``, by the
    folder their partition columns start from: the archive ("") or a merged one.

    Folders are listed by Spark tasks; the list itself is on the driver, as for any scan."""
    root = path.rstrip("/")
    found: dict[str, list[tuple[str, int]]] = {}
    for base in ["", *version.merged]:
        folder = f"{root}/{base}".rstrip("/")
        listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
                  .load(folder).select("path", "length"))
        # Listed paths carry the file system's name, the archive's own may not.
        start = len(str(workspace.hadoop_fs(spark, root)[0].makeQualified(workspace.hadoop_fs(spark, root)[1]).toString())) + 1
        mine = [(r["path"][start:], r["length"]) for r in listed.collect()]
        found[base] = [(p, n) for p, n in mine if unit(p) not in version.replaced]
    return found


def read_files(spark: SparkSession, path: str, schema: StructType, chosen: dict[str, list[str]]) -> DataFrame:
    """The rows of chosen files, columns in the order of ``schema``."""
    root, out = path.rstrip("/"), spark.createDataFrame([], schema)
    for base, names in chosen.items():
        if names:
            rows = spark.read.schema(schema).option("basePath", f"{root}/{base}".rstrip("/")).parquet(*[f"{root}/{n}" for n in names])
            out = out.unionByName(rows.select(*schema.fieldNames()))
    return out
