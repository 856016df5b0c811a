"""Output tables with atomic commits, which stay readable if a job fails mid-write.

Each write goes to a new Parquet directory inside the table and is committed by creating a marker
file. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from filmkin.sources import filesystem
from filmkin.sources.pages import SMALL_PAGE_OPTIONS

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"
BASE = "base"
APPEND = "append"
MERGE = "merge"
UPSERT = "upsert"


class Commit(NamedTuple):
    """A committed write. Its directory name is its fields joined by dots.

    A merge commit compacts the last `part` commits, which together contain `parts` appends.
    """

    sequence: str
    kind: str
    part: str
    parts: str
    label: str
    attempt: str


class CommitLog:
    """The log of committed writes in a table directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether there is any committed data to read."""
        return any(self._live())

    def ends_with(self, label: str) -> bool:
        """Return whether the latest commit has the given `label`."""
        return any(last_commit.label == label for last_commit in self._writes()[-1:])

    def current_label(self) -> str:
        """Return the label of the latest commit visible to `read`."""
        base, deltas = self._live()
        return (base + deltas)[-1].label

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the directories of all but the last `keep` versions, which are safe to delete.

        A version is retained as long as a later one counts as a change to it (see `Table.base`).
        Appends that have been compacted are also returned.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        commits = self._writes()
        version_starts = []
        base_label = None
        for position, commit in enumerate(commits, start=1):
            completes_base = commit.kind == BASE and commit.part == commit.parts
            if completes_base and not (
                base_label and commit.label.startswith(f"{base_label}-")
            ):
                version_starts.append(position - int(commit.parts))
                base_label = commit.label
        first_retained = version_starts[-keep] if len(version_starts) >= keep else 0
        base, deltas = self._live()
        since_base = commits[commits.index(base[-1]) if base else 0 :]
        compacted = [
            c for c in since_base if c.kind in (APPEND, MERGE) and c not in deltas
        ]
        return [self._folder(commit) for commit in commits[:first_retained] + compacted]

    def _writes(self) -> list[Commit]:
        dir_names = filesystem.list_dirs_containing(
            self.spark, self.path, _COMMIT_MARKER
        )
        return [Commit(*name.split(".")) for name in dir_names]

    def _live(self, *ignored_prefixes: str) -> tuple[list[Commit], list[Commit]]:
        """Return the commits of the latest complete base version, and the deltas committed since."""
        commits = [
            commit
            for commit in self._writes()
            if not commit.label.startswith(ignored_prefixes)
        ]
        base, deltas = [], []
        for position, commit in enumerate(commits, start=1):
            if commit.kind == MERGE:
                deltas[-int(commit.part) :] = [commit]
            elif commit.kind != BASE:
                deltas.append(commit)
            elif commit.part == commit.parts:
                base = commits[position - int(commit.parts) : position]
                deltas = []
        return base, deltas

    @contextmanager
    def _writing(
        self, kind: str, label: str, part: int = 1, num_parts: int = 1
    ) -> Iterator[Commit]:
        """Yield a pending commit, and mark it complete if the block exits without an error."""
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"a label holds letters, digits and hyphens only, not {label!r}"
            )
        sequence = (
            max((int(commit.sequence) for commit in self._writes()), default=0) + 1
        )
        commit = Commit(
            f"{sequence:010d}", kind, str(part), str(num_parts), label, uuid.uuid4().hex
        )
        yield commit
        filesystem.touch(self.spark, f"{self._folder(commit)}/{_COMMIT_MARKER}")
        logger.info(
            "%s: wrote %s %s, part %d of %d", self.path, kind, label, part, num_parts
        )

    def _store(self, df: DataFrame, path: str) -> None:
        df.write.options(**SMALL_PAGE_OPTIONS).parquet(path)

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{'.'.join(commit)}"


class Table(CommitLog):
    """A table stored as a base version followed by either appends or upserts.

    A `label` (letters, digits and hyphens) identifies the content of a write. Repeating the last
    append or upsert with the same label is a no-op, so retries and replayed batches are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_upserts: int = 16,
        max_appends: int = 8,
    ):
        super().__init__(spark, path)
        if max_appends < 2:
            raise ValueError("a merge needs two appends or more")
        self.max_upserts = max_upserts
        self.max_appends = max_appends
        self._schemas: dict[Commit, StructType] = {}

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        base, deltas = self._live()
        if not deltas or deltas[0].kind != UPSERT:
            return self._scan(base + deltas)
        changesets = [self._scan([commit]) for commit in deltas]
        return apply_changesets(self._scan(base) if base else None, changesets)

    def replace(self, df: DataFrame, label: str = "all") -> DataFrame:
        """Replace the table's contents with `df` and return the rows read back from storage."""
        return self._scan([self._write(df, BASE, label)])

    def base(self, label: str) -> DataFrame | None:
        """Return base version `label` without later changes, or None if it is missing or superseded.

        Commits labeled `<label>-<anything>` count as changes to it, even if they are full versions.
        """
        base, _ = self._live(f"{label}-")
        if not base or base[0].label != label:
            return None
        logger.info("%s: reusing version %s", self.path, label)
        return self._scan(base)

    def ensure(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return base version `label`, first writing it from `build_df()` if necessary."""
        existing_df = self.base(label)
        return self.replace(build_df(), label) if existing_df is None else existing_df

    def replace_in_parts(
        self, build_part: Callable[[int], DataFrame], num_parts: int, label: str
    ) -> DataFrame:
        """Like `replace`, but resumable for expensive results; `build_part(i)` returns part i.

        Parts that an interrupted run committed with the same label are reused, and readers see the
        previous version until the last part is committed.
        """
        completed_parts = 0
        for last_commit in self._writes()[-1:]:
            if (last_commit.kind, last_commit.label, last_commit.parts) == (
                BASE,
                label,
                str(num_parts),
            ):
                completed_parts = int(last_commit.part)
        for index in range(completed_parts, num_parts):
            self._write(build_part(index), BASE, label, index + 1, num_parts)
        return self._scan(self._live()[0])

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df` to the table, with tiered compaction.

        Every `max_appends` commits in one tier are compacted into a single commit in the next, so
        read and write amplification grow only logarithmically with the number of appends.
        """
        if not self.ends_with(label):
            self._write(df, APPEND, label)
        while True:
            candidates = self._live()[1][-self.max_appends :]
            if (
                len(candidates) < self.max_appends
                or candidates[0].parts != candidates[-1].parts
            ):
                return
            self._write(
                self._scan(candidates),
                MERGE,
                label,
                len(candidates),
                len(candidates) * int(candidates[0].parts),
            )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        label: str,
        removed: DataFrame | None = None,
    ) -> None:
        """Replace all stored rows whose key appears in `df` or `removed` with the rows of `df`.

        Only the changeset is written. After `max_upserts` changesets, the table is compacted into
        a new base version to keep reads cheap.
        """
        if self.ends_with(label):
            return
        self._write(build_changeset(df, key_columns, removed), UPSERT, label)
        if len(self._live()[1]) >= self.max_upserts:
            self.replace(self.read(), label)

    def _write(self, df: DataFrame, kind: str, label: str, *part_args: int) -> Commit:
        with self._writing(kind, label, *part_args) as commit:
            self._store(df, self._folder(commit))
        self._schemas[commit] = df.schema
        return commit

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no complete table at {self.path}")
        reader = self.spark.read
        if commits[-1] in self._schemas:
            reader = reader.schema(self._schemas[commits[-1]])
        return reader.parquet(*map(self._folder, commits))


def build_changeset(
    df: DataFrame, key_columns: Sequence[str], removed: DataFrame | None = None
) -> DataFrame:
    """Build an upsert's changeset: the rows of `df` plus tombstones for the keys in `removed`."""
    upserts = df.select(
        "*", lit(False).alias("_removed", metadata={"key": list(key_columns)})
    )
    if removed is None:
        return upserts
    tombstones = removed.select(*key_columns, lit(True).alias("_removed"))
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def apply_changesets(
    base: DataFrame | None, changesets: Sequence[DataFrame]
) -> DataFrame:
    """Apply `changesets` (see `build_changeset`) to `base` in order and return the result."""
    numbered_changesets = (
        df.withColumn("_order", lit(order)) for order, df in enumerate(changesets)
    )
    latest_changes = all_changes = reduce(DataFrame.unionByName, numbered_changesets)
    key_columns = all_changes.schema["_removed"].metadata["key"]
    if len(changesets) > 1:
        latest_order = all_changes.groupBy(key_columns).agg(
            F.max("_order").alias("_order")
        )
        latest_changes = all_changes.join(
            latest_order, [*key_columns, "_order"], "left_semi"
        )
    columns = [
        name for name in all_changes.columns if name not in ("_order", "_removed")
    ]
    upserts = latest_changes.where("NOT _removed").select(columns)
    return (
        upserts
        if base is None
        else upserts.unionByName(base.join(all_changes, key_columns, "left_anti"))
    )
