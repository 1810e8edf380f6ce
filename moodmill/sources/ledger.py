"""Atomic commits on plain Parquet directories, for output that must survive a crash or restart.

Each write attempt uses its own directory and only becomes visible once an empty commit marker
exists next to it. Nothing is renamed, overwritten or deleted, so this is also safe on object
stores. A ledger supports one writer at a time and any number of readers. Entries are grouped into
pages by number, so looking up one entry or the latest few does not require a full listing.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.frames import run_concurrently, columns_except, create_small_df
from moodmill.sources import files
from moodmill.sources.buckets import BucketSpec

SNAPSHOT_INTERVAL = 32
_ENTRIES_PER_PAGE = 256
_COMMIT_MARKER = ".committed"
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Entry:
    """A committed set of tables, with a small amount of JSON metadata in `note`."""

    spark: SparkSession
    number: int
    path: str

    @property
    def _manifest(self) -> dict:
        return _read_manifest(self.spark, self.path)

    @property
    def note(self) -> dict:
        return self._manifest["note"]

    @property
    def committed_at(self) -> datetime:
        """The time the entry became visible to readers."""
        return _cached_written_at(self.spark, self.path + _COMMIT_MARKER)

    @property
    def table_names(self) -> list[str]:
        return list(self._manifest["tables"])

    @property
    def buckets(self) -> BucketSpec | None:
        raw_spec = self._manifest.get("buckets")
        return raw_spec and BucketSpec(*raw_spec)

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self._manifest["tables"][name])
        if self.buckets and self.buckets.key in schema.names:
            return self.buckets.read(self.spark, f"{self.path}/{name}", schema)
        return self.spark.read.schema(schema).parquet(
            files.escape_glob(f"{self.path}/{name}")
        )


@dataclass(frozen=True)
class Ledger:
    """An append-only directory of numbered entries that are immutable once committed."""

    spark: SparkSession
    root: str

    def entries(self) -> list[Entry]:
        """Return the committed entries by ascending number."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[Entry]:
        """Yield the committed entries by descending number, listing each page lazily."""
        dir_names = files.names_in(self.spark, self.root, "page_*")
        for page in sorted(
            (int(name.removeprefix("page_")) for name in dir_names), reverse=True
        ):
            yield from reversed(self._find(f"{self.root}/page_{page}", "*"))

    def get(self, number: int) -> Entry | None:
        return next(iter(self._find(self._page_of(number), f"{number:08}")), None)

    def latest(self) -> Entry | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def commit(
        self,
        number: int,
        tables: Mapping[str, DataFrame],
        note: dict | None = None,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> Entry:
        """Commit an entry. If `number` is already committed, return that entry without writing.

        Tables that contain the `buckets` key are bucketed by it. Other tables are partitioned by
        the `partition_by` column if they have it.
        """
        if existing := self.get(number):
            return existing
        path = f"{self._page_of(number)}/{number:08}_{uuid.uuid4().hex[:12]}"

        def write_table(name: str) -> None:
            df = tables[name]
            if buckets and buckets.key in df.columns:
                buckets.write(df, f"{path}/{name}")
            else:
                partition_cols = [
                    column for column in df.columns if column == partition_by
                ]
                df.write.partitionBy(*partition_cols).parquet(f"{path}/{name}")

        run_concurrently(self.spark, write_table, {name: name for name in tables})
        manifest = {
            "note": note or {},
            "buckets": buckets,
            "tables": {name: df.schema.jsonValue() for name, df in tables.items()},
        }
        files.write_text(
            self.spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=1)
        )
        files.write_text(self.spark, path + _COMMIT_MARKER, "")
        return Entry(self.spark, number, path)

    def read(
        self, name: str, schema: str, entries: Sequence[Entry] | None = None
    ) -> DataFrame:
        """Read one table across the given entries, defaulting to all committed entries."""
        entries = self.entries() if entries is None else entries
        if not entries:
            return create_small_df(self.spark, [], schema)
        paths = (files.escape_glob(f"{entry.path}/{name}") for entry in entries)
        return self.spark.read.schema(schema).parquet(*paths)

    def _page_of(self, number: int) -> str:
        return f"{self.root}/page_{number // _ENTRIES_PER_PAGE}"

    def _find(self, page_dir: str, number_pattern: str) -> list[Entry]:
        entries = {}
        for marker in files.names_in(
            self.spark, page_dir, f"{number_pattern}_*{_COMMIT_MARKER}"
        ):
            number, path = int(marker.partition("_")[0]), f"{page_dir}/{marker}"
            entries.setdefault(
                number, Entry(self.spark, number, path.removesuffix(_COMMIT_MARKER))
            )
        return [entries[number] for number in sorted(entries)]


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table of numbered batches, whose write cost scales with batch size.

    Batches are appended as is, and `fold` reduces the stored rows to one per key at read time;
    it must be idempotent. A compacted snapshot is written every `snapshot_every` batches, so
    readers never have to merge more than that many entries.
    """

    ledger: Ledger
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    snapshot_every: int = SNAPSHOT_INTERVAL

    @classmethod
    def of_sums(
        cls,
        ledger: Ledger,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> Self:
        """Create a table that sums all non-key columns per key across batches."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            sum_exprs = [F.sum(name).alias(name) for name in columns_except(df, *keys)]
            return df.groupBy(*keys).agg(*sum_exprs)

        return cls(ledger, schema, sum_by_key, snapshot_every)

    def has(self, batch_id: int) -> bool:
        return self.ledger.get(batch_id) is not None

    def merge(self, batch_id: int, df: DataFrame, note: dict | None = None) -> None:
        """Append a batch unless it is already committed. New batch IDs must be increasing."""
        if self.has(batch_id):
            return
        entries = self._since_snapshot()
        if entries and batch_id < entries[-1].number:
            raise ValueError(
                f"Batch {batch_id} comes too late: {entries[-1].number} is merged."
            )
        df = df.to(StructType.fromDDL(self.schema))
        is_snapshot = len(entries) >= self.snapshot_every
        if is_snapshot:
            df = self.fold(
                self.ledger.read("rows", self.schema, entries).unionByName(df)
            )
        self.ledger.commit(
            batch_id, {"rows": df}, {"snapshot": is_snapshot} | (note or {})
        )

    def stored_rows(self) -> DataFrame:
        """Return the rows before `fold` is applied, so callers can filter by key first."""
        return self.ledger.read("rows", self.schema, self._since_snapshot())

    def read(self) -> DataFrame:
        return self.fold(self.stored_rows())

    def _since_snapshot(self) -> list[Entry]:
        entries = []
        for entry in self.ledger.newest_first():
            entries.insert(0, entry)
            if entry.note["snapshot"]:
                break
        return entries


_cached_written_at = lru_cache(maxsize=256)(files.written_at)


@lru_cache(maxsize=256)
def _read_manifest(spark: SparkSession, entry_path: str) -> dict:
    return json.loads(files.read_text(spark, f"{entry_path}/{_MANIFEST}"))
