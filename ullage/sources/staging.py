"""Staged table writes that neither lose nor duplicate rows if a job is interrupted.

New files are written to a staging directory and then renamed into place. This is similar to
Spark's partition overwrite, with two differences. First, all renames are logged in a manifest
before any is applied, so the next writer can complete an interrupted commit. Second, a replaced
file is deleted only if the current run wrote it; files from earlier runs are archived in the
table's ``_replaced`` directory, which readers ignore. Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.operators.joins import attach, fits_broadcast, salted_join
from ullage.sources.files import Folder
from ullage.sources.tables import STORED_IN_COL, Table

REPLACED_DIR = "_replaced"
SMALL_FILE_BYTES = 2**25

_STAGING_DIR = "_staged"
_RENAMES_FILE = "renames.json"
_PROGRESS_FILE = "_progress.json"


class Transaction:
    """Staged inserts and deletes, invisible to readers until the ``changing`` block exits."""

    def __init__(self, home: Table, stage: Folder):
        self.home = home
        self.stage = stage
        self.renames: list[tuple[str, str]] = []
        self._steps = 0

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage an append and return the staged rows, which are readable until the block exits."""
        staged = table.write_copy(df, self._next_folder())
        self._bring_in(table, staged.folder, staged.files())
        return staged.read()

    def drop(self, table: Table, names: Iterable[str]) -> None:
        """Stage the removal of the given files or partition directories from a table."""
        discard_dir = self._next_folder()
        archive_dir = table.folder / f"{REPLACED_DIR}/{basename(self.stage.path)}"
        for name in names:
            is_partition_dir = "=" in basename(name)
            files = (
                {f"{name}/{file}" for file in table.folder.names(name)}
                if is_partition_dir
                else {name}
            )
            target_dir = discard_dir if files <= table.written else archive_dir
            self.renames.append((table.folder / name, f"{target_dir}/{name}"))
            table.written.difference_update(files)

    def overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self.drop(table, table.entries(partitions))
        self.append(table, df)

    def delete(
        self,
        table: Table,
        stale_df: DataFrame,
        key_cols: Sequence[str],
        *,
        merge_files: bool = True,
    ) -> None:
        """Delete the keys in ``stale_df`` by rewriting the files that contain them.

        ``stale_df`` must be read from ``table.located()``. If a key appears in several files,
        ``stale_df`` must include a row for each of those files.

        Merging the remaining rows requires a shuffle. With ``merge_files=False`` each file is
        rewritten separately, unless the stale keys are too large to broadcast and force a shuffle.
        """
        counts_by_file = dict(stale_df.groupBy(STORED_IN_COL).count().collect())
        if counts_by_file:
            stale_count = sum(counts_by_file.values())
            remaining_df = _drop_stale_rows(
                table.located().scan(counts_by_file), stale_df, key_cols, stale_count
            )
            self.drop(table, counts_by_file)
            if merge_files or not fits_broadcast(
                stale_df.select(*key_cols), stale_count
            ):
                self.append(table, remaining_df)
            else:
                staged = table.write_as_read(remaining_df, self._next_folder())
                self._bring_in(table, staged.folder, staged.files())

    def upsert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Like :meth:`append`, but replace rows with matching keys. A key's date must not change."""
        staged_df = self.append(table, df)
        target_table = table.located()
        existing_df = (
            target_table.read_days_of(staged_df, table.time_column)
            if table.time_column
            else target_table.read()
        )
        self.delete(
            table, existing_df.join(staged_df, list(key_cols), "semi"), key_cols
        )
        return staged_df

    def record(self, name: str, value: object) -> None:
        """Record a job's progress. It is visible to :func:`read_progress` after the commit."""
        staging_folder = Folder(self.home.spark, self._next_folder())
        staging_folder.publish_text(
            _PROGRESS_FILE, json.dumps({**read_progress(self.home), name: value})
        )
        self.drop(self.home, self.home.folder.names(prefix=_PROGRESS_FILE))
        self._bring_in(self.home, staging_folder, [_PROGRESS_FILE])

    def _bring_in(
        self, table: Table, staging_folder: Folder, names: Collection[str]
    ) -> None:
        self.renames += [(staging_folder / name, table.folder / name) for name in names]
        table.written.update(names)

    def _next_folder(self) -> str:
        self._steps += 1
        return self.stage / f"step-{self._steps}"


@contextmanager
def changing(home: Table) -> Iterator[Transaction]:
    """Open a transaction on ``home`` and any tables that are only modified together with it.

    Any interrupted commit from an earlier run is completed first, so read the tables inside the
    block. If the block raises, none of its changes are applied.
    """
    for leftover_dir in home.folder.names(prefix=_STAGING_DIR):
        if home.folder.exists(f"{leftover_dir}/{_RENAMES_FILE}"):
            _rename_all(
                home.folder,
                json.loads(home.folder.read_text(f"{leftover_dir}/{_RENAMES_FILE}")),
            )
        home.folder.publish(leftover_dir, f"{REPLACED_DIR}/{leftover_dir}/stage")

    is_committing = False
    with home.folder.temporary(
        _STAGING_DIR, keep_if=lambda: is_committing
    ) as staging_dir:
        txn = Transaction(home, Folder(home.spark, staging_dir))
        writer_marker = Folder(home.spark, f"{staging_dir}/claim")
        writer_marker.create()
        yield txn
        if not writer_marker.exists():
            raise RuntimeError(
                f"another job began to change {home.path}; this one changed nothing"
            )
        home.folder.publish_text(
            f"{basename(staging_dir)}/{_RENAMES_FILE}", json.dumps(txn.renames)
        )
        is_committing = True
        _rename_all(home.folder, txn.renames)
        is_committing = False


def read_progress(table: Table) -> dict:
    """Return the progress metadata recorded by the jobs that write to a table."""
    return (
        json.loads(table.folder.read_text(_PROGRESS_FILE))
        if table.folder.exists(_PROGRESS_FILE)
        else {}
    )


def append(table: Table, df: DataFrame) -> None:
    """Append rows to a table."""
    with changing(table) as txn:
        txn.append(table, df)


def overwrite(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table and return its new contents. ``df`` may be derived from the same table."""
    with changing(table) as txn:
        txn.overwrite(table, df)
    return table.read()


def compact(
    home: Table, *other_tables: Table, months: Collection[int] | None = None
) -> None:
    """Compact the tables' small files in each partition that has more than one."""
    with changing(home) as txn:
        for table in (home, *other_tables):
            file_sizes = table.files(months if table.time_column else None)
            small_files = [
                name for name, size in file_sizes.items() if size < SMALL_FILE_BYTES
            ]
            counts_by_partition = Counter(map(dirname, small_files))
            if files_to_compact := [
                name for name in small_files if counts_by_partition[dirname(name)] > 1
            ]:
                txn.drop(table, files_to_compact)
                txn.append(table, table.scan(files_to_compact))


def _drop_stale_rows(
    df: DataFrame, stale_df: DataFrame, key_cols: Sequence[str], stale_count: int
) -> DataFrame:
    stale_keys_df = stale_df.select(*key_cols)
    if fits_broadcast(stale_keys_df, stale_count):
        return attach(df, stale_keys_df, key_cols, "anti", fact_count=stale_count)
    # Salt by file: a skewed key is already split across files, each written by a single task.
    return salted_join(
        df,
        stale_df.select(*key_cols, STORED_IN_COL),
        key_cols,
        "anti",
        salt=F.hash(STORED_IN_COL),
    )


def _rename_all(folder: Folder, renames: Iterable[Sequence[str]]) -> None:
    for source, target in renames:
        folder.move(source, target)
