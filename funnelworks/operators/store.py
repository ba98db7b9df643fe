"""Keyed tables on Parquet: conform, merge, and replay-safe writes.

A stored table is a Parquet folder plus a :class:`TableSpec` (columns, types,
defaults, key, optional date partition). Merges follow upsert rules: new keys
are inserted, matched keys are overwritten, nothing is deleted, and replaying a
batch gives the same table.

How a merge is written
----------------------
1. The batch is conformed to the spec (casts, rounding to the declared decimal
   scale, defaults).
2. Only the stored partitions the batch touches are read (the touched dates, or
   buckets of the key's hash, are the one value list that reaches the Spark driver)
   and merged with the batch in one full outer join on the key.
3. The batch is computed once and written to ``_pending/<table>/<run>/batch``;
   the merged rows are staged in ``<run>/merged`` and only then written over
   the touched partitions (dynamic partition overwrite), or over the whole
   table when it has neither dates nor buckets. A first write into a table that does
   not exist yet goes straight to the table.
4. A ``_COMMITTED`` marker in the run folder closes the staged merge, and the run folder is
   deleted. While the files of an unpartitioned table are overwritten, readers get the
   staged rows. A later merge first
   re-applies any staged merge that lacks its marker, so a write that stopped
   half way is finished before new work starts, without loss or double counting.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

CREATED = "created_at"
UPDATED = "updated_at"


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and defaults of one stored table.

    ``columns`` holds ``(name, ddl_type, default)``; a default of ``None`` means
    the column is nullable with no default. ``partition_by`` names a date column
    of the key whose partitions are rewritten one by one. Tables without a date, such
    as those of users, can name a number of ``buckets`` instead: rows then lie in
    folders by the hash of the first key column, and a merge rewrites only the buckets
    of the keys it brings.
    """

    name: str
    columns: tuple[tuple[str, str, object], ...]
    key: tuple[str, ...]
    partition_by: str | None = None
    keeps_created: bool = False
    stamped: bool = True
    buckets: int = 0

    @property
    def folder_column(self) -> str | None:
        """The column that the table's folders are named by, if it has any."""
        return f"bucket_of_{self.buckets}" if self.buckets else self.partition_by

    def with_folder(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the column that says which folder each belongs to."""
        if not self.buckets:
            return rows
        return rows.withColumn(self.folder_column, F.pmod(F.hash(self.key[0]), F.lit(self.buckets)))

    @property
    def data_columns(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def stamp_columns(self) -> list[str]:
        if not self.stamped:
            return []
        return [CREATED, UPDATED] if self.keeps_created else [UPDATED]

    @property
    def all_columns(self) -> list[str]:
        return self.data_columns + self.stamp_columns

    @property
    def schema(self) -> StructType:
        fields = [StructField(n, _parse_datatype_string(t), True) for n, t, _ in self.columns]
        fields += [StructField(s, _parse_datatype_string("timestamp"), True) for s in self.stamp_columns]
        return StructType(fields)

    def without(self, *names: str) -> "TableSpec":
        """The same table as it was before ``names`` were added."""
        return replace(self, columns=tuple(c for c in self.columns if c[0] not in names))


def conform(
    df: DataFrame, spec: TableSpec, keep_absent: bool = False, no_default: Iterable[str] = ()
) -> DataFrame:
    """Cast to the declared types and fill defaults.

    Decimal casts round half-up to the declared scale. With ``keep_absent``
    columns missing from ``df`` are left out (a partial batch) instead of being
    filled with their default; columns in ``no_default`` keep their NULLs.
    """
    no_default = set(no_default)
    cols: list[Column] = []
    for name, dtype, default in spec.columns:
        if name not in df.columns:
            if keep_absent:
                continue
            c = F.lit(None).cast(dtype)
        else:
            c = F.col(name).cast(dtype)
        if default is not None and name not in no_default:
            c = F.coalesce(c, F.lit(default).cast(dtype))
        cols.append(c.alias(name))
    return df.select(*cols)


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key holds a NULL or repeats.

    Repeats are counted with a grouped aggregate (combined map-side) and joined
    back, so a key with many rows is never gathered into one task.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    dupes = df.join(repeated, list(key), "left_semi")
    return df.where(null_key).unionByName(dupes)


@dataclass
class TableStore:
    """Stored tables below one root folder."""

    spark: SparkSession
    root: str

    # -- file system --------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def _touch(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.create(p, True).close()

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isDirectory())

    # -- tables -------------------------------------------------------------
    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def exists(self, spec: TableSpec) -> bool:
        return self._exists(f"{self.path(spec)}/_SUCCESS")

    def read(self, spec: TableSpec) -> DataFrame:
        """The stored rows, in the spec's column order.

        Files written under an older schema, lacking columns added later, read
        those columns as their default.
        """
        path = self.path(spec) if self.exists(spec) else self._staged(spec)
        if path is None:
            return self.spark.createDataFrame([], spec.schema)
        return self._typed(spec, self.spark.read.schema(spec.schema).parquet(path))

    def _staged(self, spec: TableSpec) -> str | None:
        """The newest complete staged merge: the whole table while its files are being overwritten."""
        runs = [f"{run}/merged" for run in self._children(f"{self.root}/_pending/{spec.name}")]
        return next((path for path in reversed(runs) if self._exists(f"{path}/_SUCCESS")), None)

    def _unbucketed(self, spec: TableSpec) -> bool:
        """Whether a table with buckets still holds files written before it had them."""
        if not spec.buckets:
            return False
        fs, p = self._fs(self.path(spec))
        return fs.exists(p) and any(s.isFile() and s.getPath().getName().endswith(".parquet") for s in fs.listStatus(p))

    def read_partitions(self, spec: TableSpec, values: list) -> DataFrame:
        """The stored rows of the given partition values (or buckets) only.

        Only those partition folders are listed and read, so a merge into a
        table with years of daily partitions touches just the days it changes.
        """
        root = self.path(spec)
        folders = ["__HIVE_DEFAULT_PARTITION__" if v is None else v for v in values]
        paths = [f"{root}/{spec.folder_column}={folder}" for folder in folders]
        paths = [p for p in paths if self._exists(p)]
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.schema(spec.schema).option("basePath", root).parquet(*paths)
        return self._typed(spec, df)

    def _typed(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        cols = []
        for name, dtype, default in spec.columns:
            c = F.col(name)
            if default is not None:
                c = F.coalesce(c, F.lit(default).cast(dtype))
            cols.append(c.alias(name))
        return df.select(*cols, *spec.stamp_columns)

    def write_initial(self, spec: TableSpec, rows: DataFrame) -> None:
        """Write rows as the table's first content (an import or a test set-up)."""
        rows = conform(rows, spec)
        for s in spec.stamp_columns:
            rows = rows.withColumn(s, F.current_timestamp())
        w = spec.with_folder(rows).write.mode("overwrite")
        if spec.folder_column:
            w = w.partitionBy(spec.folder_column)
        w.parquet(self.path(spec))

    # -- merges -------------------------------------------------------------
    def upsert(
        self,
        spec: TableSpec,
        batch: DataFrame,
        stamp=None,
        keep_when_null: Iterable[str] = (),
        newer: str | None = None,
    ) -> DataFrame:
        """Merge ``batch`` into the table and return the stored table.

        Columns absent from ``batch`` keep their stored value on update and take
        their default on insert. Columns named in ``keep_when_null`` also keep
        the stored value where the batch holds NULL, for batches that mix full
        and partial rows. With ``newer`` (a version column such as a fetch
        time) a matched key is replaced only by a strictly newer batch row.
        """
        self.recover(spec)
        keep_when_null = set(keep_when_null)
        batch = conform(batch, spec, keep_absent=True, no_default=keep_when_null)
        missing_key = [k for k in spec.key if k not in batch.columns]
        if missing_key:
            raise ValueError(f"batch for {spec.name} lacks key columns {missing_key}")
        if not self.exists(spec):
            # A first write has nothing to merge with or lose: write the batch directly.
            self._write(spec, _fresh(spec, batch, stamp))
            return self.read(spec)
        # The batch is computed once and written out; the touched partitions and
        # the merge both read that copy.
        run = self.new_run(spec)
        batch.write.parquet(f"{run}/batch")
        staged = self.spark.read.schema(batch.schema).parquet(f"{run}/batch")
        part = spec.folder_column
        if part and not self._unbucketed(spec):
            touched = [r[0] for r in spec.with_folder(staged).select(part).distinct().collect()]
            if not touched:
                self.discard(run)
                return self.read(spec)
            existing = self.read_partitions(spec, touched)
        elif staged.isEmpty():
            self.discard(run)
            return self.read(spec)
        else:
            existing = self.read(spec)
        merged = _merge(spec, staged, existing, stamp, keep_when_null, newer)
        return self._stage_and_commit(spec, merged, run)

    def replace_partitions(self, spec: TableSpec, rows: DataFrame, stamp=None) -> DataFrame:
        """Replace the partitions present in ``rows`` with ``rows``; others stay as they are."""
        if not spec.folder_column:
            raise ValueError(f"{spec.name} has no partition column")
        self.recover(spec)
        return self._stage_and_commit(spec, _fresh(spec, rows, stamp), self.new_run(spec))

    def new_run(self, spec: TableSpec) -> str:
        """A new folder for one merge's batch and staged rows."""
        return f"{self.root}/_pending/{spec.name}/{time.time_ns():020d}-{uuid.uuid4().hex}"

    def _stage_and_commit(self, spec: TableSpec, merged: DataFrame, run: str) -> DataFrame:
        merged.write.mode("errorifexists").parquet(f"{run}/merged")
        self._commit(spec, run)
        self.discard(run)
        return self.read(spec)

    def _commit(self, spec: TableSpec, run: str) -> None:
        staged = self.spark.read.schema(spec.schema).parquet(f"{run}/merged")
        self._write(spec, staged)
        self._touch(f"{run}/_COMMITTED")

    def has_rows(self, path: str) -> bool:
        """Whether a Parquet folder was written at ``path``."""
        return self._exists(f"{path}/_SUCCESS")

    def discard(self, run: str) -> None:
        """Delete a folder that this run made, once its rows are in the table."""
        fs, p = self._fs(run)
        fs.delete(p, True)

    def _write(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` (the whole table when unpartitioned)."""
        rows = spec.with_folder(rows.select(*spec.all_columns))
        part = spec.folder_column
        if part:
            # Rows of a folder go together; adaptive execution splits a folder that is too large for one task.
            rows = rows.hint("rebalance", F.col(part))
        w = rows.write.mode("overwrite")
        if part:
            # Files from before the table had buckets are replaced as a whole, once.
            mode = "static" if self._unbucketed(spec) else "dynamic"
            w = w.option("partitionOverwriteMode", mode).partitionBy(part)
        w.parquet(self.path(spec))
        if part:
            # A dynamic partition overwrite leaves no success marker at the root.
            self._touch(f"{self.path(spec)}/_SUCCESS")

    def recover(self, spec: TableSpec) -> None:
        """Finish staged merges that were written but not committed, oldest first."""
        for run in self._children(f"{self.root}/_pending/{spec.name}"):
            if self._exists(f"{run}/merged/_SUCCESS") and not self._exists(f"{run}/_COMMITTED"):
                self._commit(spec, run)


def _merge(
    spec: TableSpec, batch: DataFrame, existing: DataFrame, stamp, keep_when_null: set, newer: str | None = None
) -> DataFrame:
    b = batch.select(
        *[F.col(c).alias(f"b__{c}") for c in batch.columns], F.lit(True).alias("b__present")
    )
    t = existing.select(
        *[F.col(c).alias(f"t__{c}") for c in spec.all_columns], F.lit(True).alias("t__present")
    )
    cond = None
    for k in spec.key:
        e = F.col(f"b__{k}").eqNullSafe(F.col(f"t__{k}"))
        cond = e if cond is None else cond & e
    j = b.join(t, cond, "full_outer")
    in_batch = F.col("b__present").isNotNull()
    in_target = F.col("t__present").isNotNull()
    if newer is not None:
        # A matched key keeps its stored row unless the batch row is strictly newer.
        in_batch = in_batch & (~in_target | (F.col(f"b__{newer}") > F.col(f"t__{newer}")))
    stamp_col = F.current_timestamp() if stamp is None else F.lit(stamp).cast("timestamp")
    out: list[Column] = []
    for name, dtype, default in spec.columns:
        tcol = F.col(f"t__{name}")
        if name in spec.key:
            c = F.coalesce(F.col(f"b__{name}"), tcol)
        elif name in batch.columns:
            bcol = F.col(f"b__{name}")
            if name in keep_when_null:
                c = F.when(in_batch & bcol.isNotNull(), bcol).otherwise(tcol)
            else:
                c = F.when(in_batch, bcol).otherwise(tcol)
        else:
            c = tcol
        if default is not None:
            c = F.coalesce(c, F.lit(default).cast(dtype))
        out.append(c.cast(dtype).alias(name))
    if spec.stamped:
        if spec.keeps_created:
            out.append(F.when(in_target, F.col(f"t__{CREATED}")).otherwise(stamp_col).alias(CREATED))
        out.append(F.when(in_batch, stamp_col).otherwise(F.col(f"t__{UPDATED}")).alias(UPDATED))
    return j.select(*out)


def _fresh(spec: TableSpec, batch: DataFrame, stamp) -> DataFrame:
    """Batch rows as inserted into an empty table: defaults filled, stamps set."""
    stamp_col = F.current_timestamp() if stamp is None else F.lit(stamp).cast("timestamp")
    rows = conform(batch, spec)
    for s in spec.stamp_columns:
        rows = rows.withColumn(s, stamp_col)
    return rows


def store_for(spark: SparkSession, root: str | None = None) -> TableStore:
    """A store at ``root``, or at the session's warehouse root."""
    from funnelworks.session import warehouse_root

    return TableStore(spark, root or warehouse_root(spark))
