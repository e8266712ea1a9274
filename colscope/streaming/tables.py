"""Streaming output tables whose per-batch cost scales with the batch size, not the table size or history.

Rows are sorted by key and written in small Parquet pages, so key lookups scan little data. Compaction covers only
recent, small commits, so most of a table is rewritten only once it has roughly doubled in size. Each table has a
single writer, so that writer only needs to list the commit directories once, at startup.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from colscope.functions.columns import ColumnNames, cols
from colscope.sources import store
from colscope.sources.files import directory_size_bytes, qualify_path
from colscope.sources.store import Commit, StoredTable, output_table

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


@dataclass(frozen=True)
class StreamTable(StoredTable):
    """The streaming writer's view of a stored table. Only the latest batch label may be rewritten."""

    @cached_property
    def _recent(self) -> list[Commit]:
        return super().commits()

    @cached_property
    def _numbers(self) -> Iterator[int]:
        return count(super()._next_number())

    def commits(self) -> list[Commit]:
        """Return the completed commits needed to read the table or replay its last batch, oldest first."""
        return list(self._recent)

    def superseded(self) -> list[str]:
        """Return the directories that can be expired. Requires a full directory listing."""
        return StoredTable(self.spark, self.path, self.keys).superseded()

    def append(
        self,
        df: DataFrame,
        label: str,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append a batch, compacting first if there are too many live commits. ``keep`` filters the compacted rows."""
        live_commits = self.live_commits()
        if len(live_commits) >= store.MOST_LIVE_COMMITS and label not in self.labels():
            to_compact = self._worth_merging(live_commits)
            compacted_df = self._rows_of(to_compact, df.schema)
            self._commit(
                keep(compacted_df) if keep else compacted_df,
                f"from{to_compact[0].number}",
                f"merged-{to_compact[-1].number}",
            )
        return super().append(df, label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        self.append(df, label)

    def _worth_merging(self, live_commits: list[Commit]) -> list[Commit]:
        """Select commits to compact: the newer half, plus older ones until one exceeds the size of all later ones."""
        sizes = [
            directory_size_bytes(self.spark, commit.folder) for commit in live_commits
        ]
        start = (len(live_commits) - 1) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return live_commits[start:]

    def _commit(self, df: DataFrame, scope: str, label: str) -> DataFrame:
        if not self.keys:
            return super()._commit(df, scope, label)
        sort_by = df.sortWithinPartitions if scope == "part" else df.orderBy
        return super()._commit(
            sort_by(*cols(self.keys)), scope, label, **_SMALL_PAGE_OPTIONS
        )

    def _next_number(self) -> int:
        return next(self._numbers)

    def _finished(self, commit_dir: str) -> None:
        commit = Commit.from_folder(qualify_path(self.spark, commit_dir))
        self._recent[:] = [*self.live_commits(before=commit.label), commit]


def stream_table(
    spark: SparkSession, output_dir: str, name: str, keys: ColumnNames = ()
) -> StreamTable:
    """Return the named table in a stream's output directory."""
    return StreamTable(spark, output_table(spark, output_dir, name).path, keys)
