"""The lake: partitioned Parquet tables under one root, committed atomically.

Each table lives in a snapshot folder ``<root>/<table>/<snapshot>/`` written
with Spark's overwrite mode, so a snapshot never holds stale partitions.  A
write becomes visible only when its manifest file is committed
(``<root>/_manifests/<table>/<seq>.json``, written to a temporary name and
renamed), so readers see the previous complete snapshot or the new one,
never a half-written table.  A snapshot name that depends only on the inputs
makes a rerun land in the same folder and replace any partial files of a
stopped run.

Tables are read back with their declared schema: partition columns come back
with their declared types (``'007'`` stays a string) and in declared order.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tempolake import schemas
from tempolake.session import stored, stored_at

# Characters Spark escapes as %XX in partition directory names.
_ESCAPED = "\"#%'*/:=?\\\x7f{[]^"
_MAX_DIR_BYTES = 255
MOST_FOLDERS = 16  # that readers of one partition have to open


class PartitionValueError(ValueError):
    """A partition value cannot be stored as a directory name without changing it."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically: temporary name, then rename."""
    final, fs = _jvm_fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not commit {path}")


def _read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_files(spark: SparkSession, path: str) -> bool:
    """True if the folder exists and holds a file at any depth."""
    p, fs = _jvm_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.listFiles(p, True).hasNext())


def _partition_dirs(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Partition folders under ``path``, such as ``year=2019/month=2``."""
    found = [""]
    for _ in range(depth):
        found = [f"{d}/{n}".lstrip("/") for d in found for n in _list_names(spark, f"{path}/{d}") if "=" in n]
    return sorted(found)


def _partition_fingerprints(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Per partition value: row count and two order-free hash sums of its rows.

    Two versions of a partition with equal fingerprints hold the same
    multiset of rows (up to a hash collision); the aggregate combines
    map-side, unlike a row-by-row comparison of the two versions.
    """
    row = [F.col(c) for c in df.columns]
    fp = F.struct(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*row).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*row).cast("decimal(38,0)")).alias("h2"),
    )
    return df.groupBy(*[F.col(c).alias(f"{prefix}{c}") for c in cols]).agg(fp.alias(f"{prefix}fp"))


def check_partition_values(df: DataFrame, table: str, cols: Sequence[str]) -> None:
    """Fail, naming the table and a value, when a string partition value would not round-trip.

    An empty string is stored as the null partition, and a value whose
    escaped directory name exceeds 255 bytes cannot be written.
    """
    string_cols = [c for c in cols if dict(df.dtypes)[c] == "string"]
    if not string_cols:
        return
    problems = []
    for c in string_cols:
        v = F.col(c)
        escaped_extra = 2 * F.length(F.regexp_replace(v, "[^" + "".join("\\" + ch for ch in _ESCAPED) + "]", ""))
        dir_bytes = F.octet_length(v) + escaped_extra + len(c) + 1
        bad = (v == "") | (dir_bytes > _MAX_DIR_BYTES)
        problems.append(F.min(F.when(bad, v)).alias(c))
    found = df.agg(*problems).first()
    for c in string_cols:
        if found[c] is not None:
            shown = repr(found[c]) if len(found[c]) < 80 else repr(found[c][:80] + "...")
            raise PartitionValueError(
                f"table {table}: partition column {c} holds {shown}, which cannot be stored as a directory name"
            )


@dataclass
class Lake:
    """A lake root holding committed, declared-schema tables."""

    spark: SparkSession
    root: str
    _made: set[str] = field(default_factory=set)

    def _manifest_dir(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_manifests/{table}"

    def version(self, table: str) -> int:
        """The number of the latest committed version of a table; 0 if there is none."""
        names = [n.split(".")[0] for n in _list_names(self.spark, self._manifest_dir(table)) if n.endswith(".json")]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def manifest(self, table: str, version: int | None = None) -> dict | None:
        """The manifest of a committed version of a table (default: the latest), or None."""
        version = version or self.version(table)
        text = _read_text(self.spark, f"{self._manifest_dir(table)}/{version:08d}.json") if version else None
        return json.loads(text) if text else None

    def _folders(self, table: str, version: int | None = None) -> list[dict]:
        """The folders whose files make up the committed table, each with its partitions (None: all)."""
        m = self.manifest(table, version)
        if m is None:
            raise FileNotFoundError(f"no committed table {table} under {self.root}")
        return m.get("folders") or [{"path": m["path"], "partitions": None}]

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        snapshot: str | None = None,
        extra: dict | None = None,
        rebalance: bool = True,
        file_rows: int | None = None,
        many_folders: bool = False,
    ) -> dict:
        """Replace a table: write a full snapshot, then commit it in the manifest.

        ``file_rows`` is the most rows a file may hold.  ``many_folders`` is for partition values
        that few rows share: there, the time goes into creating folders, not into the rows in them.
        """
        schema = schemas.TABLE_SCHEMAS.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if partition_by:
            check_partition_values(df, table, partition_by)
            if many_folders:
                # a fixed number of tasks shares the folders; by size, all would go to one
                df = df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *partition_by)
            elif rebalance:
                # adaptive rebalance: rows of one partition value go to few files,
                # while a value holding most rows is still split over many tasks
                df = df.hint("rebalance", *partition_by)
        snap = snapshot or uuid.uuid4().hex[:16]
        path = f"{self.root.rstrip('/')}/{table}/{snap}"
        if self.manifest(table) and path in [f["path"] for f in self._folders(table)]:
            path = f"{path}-{uuid.uuid4().hex[:8]}"  # readers still use the committed folder
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if file_rows:
            writer = writer.option("maxRecordsPerFile", file_rows)
        if many_folders:
            # tasks move their own files into place; readers see none before the manifest names them
            writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._made.add(path)
        return self.commit(table, path, partition_by, extra)

    def commit(self, table: str, path: str, partition_by: Sequence[str], extra: dict | None = None) -> dict:
        seq = self.version(table) + 1
        manifest = {"table": table, "path": path, "partition_by": list(partition_by), **(extra or {})}
        _write_text(self.spark, f"{self._manifest_dir(table)}/{seq:08d}.json", json.dumps(manifest))
        return manifest

    def _read_folders(self, folders: Sequence[dict], schema: StructType) -> DataFrame:
        read = self.spark.read.schema(schema)
        df = None
        for f in folders:
            if f["partitions"] is None:
                part = read.parquet(f["path"])
            else:
                part = read.option("basePath", f["path"]).parquet(*[f"{f['path']}/{p}" for p in f["partitions"]])
            part = part.select(*[c.name for c in schema.fields])
            df = part if df is None else df.unionByName(part)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """A committed table with its declared schema and column order."""
        return self._read_folders(self._folders(table), schema or schemas.TABLE_SCHEMAS[table])

    def row_changes(self, table: str, since: int) -> DataFrame:
        """Rows whose number of copies differs between version ``since`` and the latest one, with the difference as ``delta``.

        Versions that name a folder with their own changes are summed up from these.  Otherwise the two
        versions are compared, without reading partitions that both take from the same folder.
        """
        schema = schemas.TABLE_SCHEMAS[table]
        kept = [self.manifest(table, v).get("changes") for v in range(since + 1, self.version(table) + 1)]
        if None not in kept:
            with_delta = StructType([*schema.fields, StructField("delta", LongType())])
            both = self._read_folders([{"path": path, "partitions": None} for paths in kept for path in paths], with_delta)
            return both.groupBy(*schema.names).agg(F.sum("delta").alias("delta")).where("delta != 0")
        old, new = self._partitions(table, since), self._partitions(table)
        sides = []
        for own, other, sign in ((old, new, -1), (new, old, 1)):
            left = [{"path": path, "partitions": sorted(held - other.get(path, set()))} for path, held in own.items()]
            rows = self._read_folders([f for f in left if f["partitions"]], schema)
            sides.append(rows.withColumn("delta", F.lit(sign).cast("long")))
        both = sides[0].unionByName(sides[1])
        return both.groupBy(*schema.names).agg(F.sum("delta").alias("delta")).where("delta != 0")

    def _partitions(self, table: str, version: int | None = None) -> dict[str, set[str]]:
        """The partitions that a version of the table takes from each folder."""
        depth = len(self.manifest(table, version)["partition_by"])
        return {f["path"]: set(f["partitions"] or _partition_dirs(self.spark, f["path"], depth)) for f in self._folders(table, version)}

    def overwrite_partitions(
        self, table: str, df: DataFrame, emptied: Sequence[str] = (), extra: dict | None = None
    ) -> None:
        """Replace only the partitions present in ``df``, and those in ``emptied`` (such as ``year=2019/month=2``).

        They are written to a new folder, and the manifest then takes these partitions
        from it and the others from where they are, so readers see all of the change
        or none.  The new manifest carries no input fingerprint: a later rebuild
        doesn't take the changed table for its own.
        """
        path, new = self._write_partitions(table, df)
        self._take_partitions(table, path, new, {*new, *emptied}, extra)

    def add_rows(self, table: str, df: DataFrame, replaced: Sequence[str] = (), extra: dict | None = None) -> None:
        """Add rows to a partitioned table without touching the stored ones; only partitions in ``replaced`` give way.

        A partition that lies in more than ``MOST_FOLDERS`` folders by then is merged into one.
        """
        path, new = self._write_partitions(table, df)
        self._take_partitions(table, path, new, set(replaced), extra)
        held = self._partitions(table)
        crowded = {p for p in new if sum(p in parts for parts in held.values()) > MOST_FOLDERS}
        if crowded:
            folders = [{"path": f, "partitions": sorted(parts & crowded)} for f, parts in held.items() if parts & crowded]
            self.overwrite_partitions(table, self._read_folders(folders, schemas.TABLE_SCHEMAS[table]))

    def _write_partitions(self, table: str, df: DataFrame) -> tuple[str, list[str]]:
        """Write rows to a new folder that no version names yet; returns it with its partitions."""
        cols = self.manifest(table)["partition_by"]
        schema = schemas.TABLE_SCHEMAS.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        check_partition_values(df, table, cols)
        path = f"{self.root.rstrip('/')}/{table}/{uuid.uuid4().hex[:16]}"
        df.hint("rebalance", *cols).write.partitionBy(*cols).parquet(path)
        self._made.add(path)
        return path, _partition_dirs(self.spark, path, len(cols))

    def _take_partitions(self, table: str, path: str, new: Sequence[str], replaced: set[str], extra: dict | None) -> None:
        """Commit the table with the partitions ``new`` of a folder, and without what it held in ``replaced``."""
        if not new and not replaced:
            return
        m = self.manifest(table)
        folders = []
        for held_at, held in self._partitions(table).items():
            kept = sorted(held - replaced)
            if kept:
                folders.append({"path": held_at, "partitions": kept})
        if new or not folders:
            folders.append({"path": path, "partitions": list(new) or None})
        carried = {k: m.get(k) for k in ("layout", "build", "events_id")}
        self.commit(table, path, m["partition_by"], {"folders": folders, **carried, **(extra or {})})

    def annotate(self, table: str, **extra) -> None:
        """Commit the table as it is, with more in its manifest."""
        m = self.manifest(table)
        self.commit(table, m["path"], m["partition_by"], {**m, "changes": [], **extra})

    def store_changes(self, table: str, changes: DataFrame) -> tuple[DataFrame, str]:
        """Keep rows with their ``delta`` beside the table, for a version that is about to name them under ``changes``."""
        path = f"{self.root.rstrip('/')}/_changes/{table}/{uuid.uuid4().hex[:16]}"
        self._made.add(path)
        return stored_at(changes, path), path

    def remove_own(self, superseded_only: bool = True) -> None:
        """Delete table folders that this object wrote and later writes replaced, or all that it wrote.

        Call it once nothing reads the earlier versions any more.  What earlier runs
        wrote, and partitions that the current version takes from an older folder, stay.
        """
        current = {f["path"] for p in self._made for f in self._folders(p.rsplit("/", 2)[1])} if superseded_only else set()
        for path in sorted(self._made - current):
            p, fs = _jvm_fs(self.spark, path)
            fs.delete(p, True)
            self._made.discard(path)

    def replace_changed_partitions(self, table: str, new: DataFrame) -> list[tuple]:
        """Bring a stored table to ``new`` rewriting only partitions whose rows changed.

        The changed partition values
        are collected (one row per partition value, bounded by the partition
        count, not by the data).  When a partition disappears altogether a new
        full snapshot is committed instead, so no stale partition survives and
        nothing is deleted.  Returns the changed partition values.
        """
        cols = self.manifest(table)["partition_by"]
        schema = schemas.TABLE_SCHEMAS.get(table)
        if schema is not None:
            new = new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        new = stored(new, table)  # computed once, read for the comparison and for the change
        old = _partition_fingerprints(self.read(table), cols, "_o_")
        fresh = _partition_fingerprints(new, cols, "_n_")
        on = None
        for c in cols:
            e = F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
            on = e if on is None else on & e
        changed = (
            old.join(fresh, on, "full")
            .where(~F.col("_o_fp").eqNullSafe(F.col("_n_fp")))
            .select(*[F.coalesce(F.col(f"_o_{c}"), F.col(f"_n_{c}")).alias(c) for c in cols])
        )
        values = [tuple(r) for r in changed.collect()]
        if not values:
            return []
        key_schema = StructType([new.schema[c] for c in cols])
        chosen = self.spark.createDataFrame(values, key_schema).select(*[F.col(c).alias(f"_p_{c}") for c in cols])
        cond = None
        for c in cols:
            e = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
            cond = e if cond is None else cond & e
        rows = new.join(chosen, cond, "left_semi")
        present = {tuple(r) for r in rows.select(*cols).distinct().collect()}
        if set(values) - present:
            self.write(table, new, cols)
        else:
            self.overwrite_partitions(table, rows)
        return values

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """One row per table: its name and row count as read back."""
        parts = [
            self.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# Quotes are doubled, so backslashes mean themselves; null is \\N, and text that looks like it gets one backslash more.
_CSV = {"header": "false", "escape": '"', "nullValue": r"\N", "emptyValue": "", "lineSep": "\n"}
_CSV |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small result as headerless CSV, replacing earlier content of the folder.

    Every text comes back as it was: spaces, line breaks, quotes and the empty text included.
    """
    masked = {c: F.regexp_replace(c, r"^(\\+N)$", r"\\$1") for c in _text_columns(df.schema)}
    df.withColumns(masked).coalesce(1).write.mode("overwrite").options(quoteAll="true", **_CSV).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    df = spark.read.schema(schema).options(multiLine="true", **_CSV).csv(path)
    return df.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)$", "$1") for c in _text_columns(df.schema)})


def input_fingerprint(spark: SparkSession, paths: Sequence[str], salt: str = "") -> str:
    """A short digest of the input files (path, size, modification time) and a salt.

    Only file metadata is listed on the driver; no data is read.
    """
    import hashlib

    digest = hashlib.sha256(salt.encode("utf-8"))
    for path in sorted(paths):
        p, fs = _jvm_fs(spark, path)
        statuses = fs.globStatus(p) or []
        entries = []
        for st in statuses:
            if st.isDirectory():
                it = fs.listFiles(st.getPath(), True)
                while it.hasNext():
                    f = it.next()
                    entries.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
            else:
                entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        for e in sorted(entries):
            digest.update(repr(e).encode("utf-8"))
    return digest.hexdigest()[:16]
