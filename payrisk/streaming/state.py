"""Per-user signal state kept as versioned folders, merged one named batch at a time.

Each merge writes one new version folder ``v{N}``:

* usually a *delta*: only that batch's numeric partials (already combined per
  user) and its distinct (user, kind, value) pairs, so a merge costs work in
  proportion to the batch, not to everything merged so far;
* every ``compact_every`` merges a *base*: the previous base and the deltas
  after it folded together with the batch, so reading never has to combine
  more than ``compact_every`` folders.

Each version also publishes the whole per-user table as of that batch
(``features``), assembled from the newest base and the deltas after it:
numeric partials merge by min, max and sum and value pairs by union, so the
result does not depend on how rows were cut into batches. The batch's own
state stays the size of the batch; the published table is one row per user.

The list of merged batch names is written last. A version counts only once
that list is committed (``batches/_SUCCESS``), so a stop in the middle of a
merge leaves the previous version current, and replaying a batch whose name
is already listed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import features as feat
from payrisk.sources import sinks


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class UserSignalState:
    """Versioned per-user signal state below ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, users: DataFrame, label: str = "is_fraud", compact_every: int = 16
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.users = users
        self.label = label
        self.compact_every = max(1, compact_every)
        self._made: list[int] = []

    def _exists(self, path: str) -> bool:
        p, fs = _fs(self.spark, path)
        return fs.exists(p)

    def _committed(self, v: int) -> bool:
        return self._exists(f"{self.root}/v{v}/batches/_SUCCESS")

    def _is_base(self, v: int) -> bool:
        return self._exists(f"{self.root}/v{v}/base/values/_SUCCESS")

    def _version_numbers(self) -> list[int]:
        p, fs = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for s in fs.listStatus(p):
            name = s.getPath().getName()
            if s.isDirectory() and name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out, reverse=True)

    def _chain(self) -> tuple[int, int, list[int]]:
        """(current version, its base or 0, committed deltas after the base).

        Walks down from the newest committed version and stops at the first
        base, so only the folders that make up the current table are checked.
        """
        current, deltas = 0, []
        for v in self._version_numbers():
            if not self._committed(v):
                continue
            current = current or v
            if self._is_base(v):
                return current, v, sorted(deltas)
            deltas.append(v)
        return current, 0, sorted(deltas)

    def current(self) -> int:
        """Latest committed version, 0 when nothing is merged yet."""
        return self._chain()[0]

    def merged_batches(self) -> set[str]:
        v = self.current()
        if v == 0:
            return set()
        return {r[0] for r in self.spark.read.parquet(f"{self.root}/v{v}/batches").collect()}

    def _parts(self, base: int, deltas: list[int], part: str) -> list[str]:
        paths = [f"{self.root}/v{base}/base/{part}"] if base else []
        return paths + [f"{self.root}/v{d}/delta/{part}" for d in deltas]

    def _stored(self, base: int, deltas: list[int]) -> tuple[DataFrame, DataFrame] | None:
        """Merged partials and distinct value pairs of a base and its deltas."""
        partial_paths = self._parts(base, deltas, "partials")
        if not partial_paths:
            return None
        partials = self.spark.read.parquet(*partial_paths)
        values = self.spark.read.parquet(*self._parts(base, deltas, "values"))
        if deltas:
            # A base is already one row per user and per pair; deltas add rows.
            partials = feat.merge_partials(partials)
            values = values.distinct()
        return partials, values

    def features(self) -> DataFrame:
        """The per-user table published by the current version."""
        v = self.current()
        if v == 0:
            empty = self._empty_tx()
            return self._assemble(feat.transaction_partials(empty), feat.transaction_values(empty))
        return self.spark.read.parquet(f"{self.root}/v{v}/features")

    def _empty_tx(self) -> DataFrame:
        from payrisk.sources.schemas import TRANSACTIONS, ddl

        schema = ddl([(n, "timestamp" if n == "timestamp_tr" else t) for n, t in TRANSACTIONS])
        return self.spark.createDataFrame([], schema)

    def _assemble(self, partials: DataFrame, values: DataFrame) -> DataFrame:
        signals = feat.value_signals(values, self.users, partials=partials)
        return feat.assemble(self.users, partials, signals, self.label)

    def merge(self, batch: DataFrame, *new: str) -> bool:
        """Merge the transactions (times as instants) of one batch, or of several at once, under their names.

        Several batches cost one new version and one published table. Returns
        False, changing nothing, when one of the names was merged before.
        """
        v, base, deltas = self._chain()
        names = self.merged_batches()
        if not names.isdisjoint(new):
            return False
        out = f"{self.root}/v{v + 1}"
        part = feat.transaction_partials(batch)
        values = feat.transaction_values(batch)
        compact = len(deltas) + 1 >= self.compact_every
        if compact:
            stored = self._stored(base, deltas)
            if stored is not None:
                part = feat.merge_partials(stored[0].unionByName(part))
                values = stored[1].unionByName(values).distinct()
        kind = "base" if compact else "delta"
        sinks.write_table(part, f"{out}/{kind}/partials")
        sinks.write_table(values, f"{out}/{kind}/values")
        chain = (v + 1, []) if compact else (base, [*deltas, v + 1])
        sinks.write_table(self._assemble(*self._stored(*chain)), f"{out}/features")
        listed = sorted(names.union(new))
        sinks.write_table(self.spark.createDataFrame([(n,) for n in listed], "batch string"), f"{out}/batches")
        self._made.append(v + 1)
        self._drop_superseded(v + 1 if compact else None)
        return True

    def _delete(self, path: str) -> None:
        p, fs = _fs(self.spark, path)
        if fs.exists(p):
            fs.delete(p, True)

    def _drop_superseded(self, new_base: int | None) -> None:
        # Only folders written by this object in this run are removed: whole
        # versions that a new base has folded in, and the published tables of
        # older versions (only the newest one is read).
        keep = []
        newest = self._made[-1]
        for old in self._made:
            if new_base is not None and old < new_base:
                self._delete(f"{self.root}/v{old}")
                continue
            if old != newest:
                self._delete(f"{self.root}/v{old}/features")
            keep.append(old)
        self._made = keep
