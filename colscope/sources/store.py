"""Output tables with atomic commits on plain Parquet.

Every write goes to a new numbered directory under the table path and is committed only once Spark writes
its ``_SUCCESS`` marker. A failed job therefore leaves the table unchanged, readers never see a partial
write, and no files are overwritten or deleted. Each table supports a single writer at a time.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from colscope.functions.columns import ColumnNames, cols
from colscope.plans.parallel import run_in_parallel
from colscope.sources.files import escape_glob, find_paths
from colscope.sources.tables import create_small_df

# An upsert that would leave more live commits than this compacts the table into a single commit.
MOST_LIVE_COMMITS = 16

# A commit directory name encodes its number, scope, label and the table's key columns, each key prefixed with "+".
_COMMIT_NAME = re.compile(
    r"/(?P<number>\d{10})-(?P<scope>full|part|gone|from\d+)-(?P<words>[^/]*)$"
)


@dataclass(frozen=True)
class Commit:
    """A completed write.

    ``scope`` is ``full`` for a full snapshot, ``part`` for an incremental write, ``from<N>`` for a compaction
    that replaces the commits numbered N and above, or ``gone`` for a tombstone marking the table as dropped.
    """

    folder: str
    number: int
    scope: str
    label: str
    keys: ColumnNames

    @classmethod
    def from_folder(cls, folder: str) -> "Commit | None":
        """Parse a commit from its directory name, or return None if the name does not match."""
        if not (match := _COMMIT_NAME.search(folder)):
            return None
        label, *keys = map(unquote, match["words"].split("+"))
        return cls(folder, int(match["number"]), match["scope"], label, keys)

    def replaces(self, earlier: "Commit") -> bool:
        """Return whether this commit supersedes an earlier one."""
        if self.scope == "part":
            return (earlier.scope, earlier.label) == (self.scope, self.label)
        return not self.scope.startswith("from") or earlier.number >= int(
            self.scope.removeprefix("from")
        )


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``path``. If ``keys`` is set, reads return the most recently committed row per key.

    A label identifies the load or batch that produced a write. Writing the same label again replaces
    its previous output, which makes retries after a failure idempotent.
    """

    spark: SparkSession
    path: str
    keys: ColumnNames = ()

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        markers = find_paths(self.spark, self.path, "*/_SUCCESS")
        return list(
            filter(
                None,
                (
                    Commit.from_folder(marker.removesuffix("/_SUCCESS"))
                    for marker in markers
                ),
            )
        )

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return {commit.label for commit in self.commits()}

    def live_commits(self, before: str | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the one preceding the first write of label ``before``."""
        live: list[Commit] = []
        for commit in takewhile(lambda commit: commit.label != before, self.commits()):
            live = [
                *(earlier for earlier in live if not commit.replaces(earlier)),
                commit,
            ]
        return [commit for commit in live if commit.scope != "gone"]

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current snapshot, oldest first."""
        return sorted(commit.folder for commit in self.live_commits())

    def superseded(self) -> list[str]:
        """Return directories that are safe to expire: neither the table nor a retry of its last write needs them."""
        commits = self.commits()
        retained = (
            self.live_commits() + self.live_commits(before=commits[-1].label)
            if commits
            else []
        )
        return [commit.folder for commit in commits if commit not in retained]

    def read(
        self, before: str | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the first write of label ``before``.

        With no live commits, return an empty DataFrame if ``schema`` is given, otherwise raise ``FileNotFoundError``.
        """
        commits = self.live_commits(before)
        if not commits:
            if schema is None:
                raise FileNotFoundError(f"no finished write under {self.path}")
            return create_small_df(self.spark, [], schema)
        return self._rows_of(commits, schema)

    def _rows_of(
        self, commits: list[Commit], schema: StructType | str | None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(*(escape_glob(commit.folder) for commit in commits))
        keys = commits[-1].keys
        if not keys or len(commits) == 1:
            return df
        latest_first_window = Window.partitionBy(*cols(keys)).orderBy(desc("_file"))
        versions = df.withColumn("_file", col("_metadata.file_path"))
        return (
            versions.withColumn("_age", row_number().over(latest_first_window))
            .where("_age = 1")
            .drop("_file", "_age")
        )

    def replace(self, df: DataFrame, label: str = "all") -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._commit(df, "full", label)

    def withdraw(self) -> None:
        """Mark the table as dropped with a tombstone commit. Its files remain and are treated as superseded."""
        self._commit(self.spark.range(0), "gone", "all")

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._commit(df, "part", label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert rows with new keys and replace those with existing keys. Writes only ``df`` unless compaction is due."""
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        self.append(df, label)
        if len(self.folders()) > MOST_LIVE_COMMITS:
            self.replace(self.read(schema=df.schema), label)

    def _commit(
        self, df: DataFrame, scope: str, label: str, **options: str
    ) -> DataFrame:
        encoded_suffix = "+".join(
            quote(token, safe="") for token in (label, *self.keys)
        )
        commit_dir = f"{self.path.rstrip('/')}/{self._next_number():010d}-{scope}-{encoded_suffix}"
        df.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(commit_dir)
        self._finished(commit_dir)
        return self.spark.read.schema(df.schema).parquet(escape_glob(commit_dir))

    def _next_number(self) -> int:
        attempted_commits = filter(
            None, map(Commit.from_folder, find_paths(self.spark, self.path, "*"))
        )
        return max((commit.number for commit in attempted_commits), default=0) + 1

    def _finished(self, folder: str) -> None:
        """Post-commit hook. A no-op here, because this class lists its commits on demand."""


def output_table(
    spark: SparkSession, output_dir: str, name: str, keys: ColumnNames = ()
) -> StoredTable:
    """Return the named table in a job's output directory."""
    return StoredTable(spark, f"{str(output_dir).rstrip('/')}/{name}", keys)


def publish(
    df: DataFrame, output_dir: str, name: str, load: str | None = None
) -> DataFrame:
    """Replace the named output table, or only the rows of one ``load``, and return the written rows."""
    table = output_table(df.sparkSession, output_dir, name)
    return table.replace(df) if load is None else table.append(df, load)


def publish_all(
    output_dir: str, load: str | None = None, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Publish several independent tables in parallel. See ``publish``."""
    spark = next(iter(tables.values())).sparkSession
    published = run_in_parallel(
        spark,
        *(partial(publish, df, output_dir, name, load) for name, df in tables.items()),
    )
    return dict(zip(tables, published))


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a table written by a batch or streaming job."""
    return output_table(spark, output_dir, name).read()
