"""A versioned output directory with atomic multi-table commits.

Parquet has no transactions, so a job writes each change to a new directory under ``data/``
and then commits a small manifest under ``versions/`` that lists the paths of every table.
Readers use the latest manifest, so a job that fails before committing has no visible effect.
A table is always read as a plain Parquet scan of its paths.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.operators.joins import filter_by_keys, bloom_anti_join, union_by_name
from tillworks.schemas import SNAPSHOT_TABLES, TABLES, MissingTableError
from tillworks.session import (
    get_parquet_codec,
    run_concurrently,
    configure_session,
    new_scratch_folder,
)
from tillworks.sources.changes import (
    Append,
    Change,
    Changes,
    JsonDocument,
    JsonRecords,
    Replace,
    Upsert,
)
from tillworks.sources.database import Database
from tillworks.sources.documents import assemble_document, write_items
from tillworks.sources.files import HadoopFileSystem
from tillworks.sources.tables import Shop, get_max_id, read_table

# The two purposes for which multiple jobs can share an output directory; see ``Warehouse.reserve_for``.
LIVE_TABLES = "the shop's tables"
PREVIEWS = "previews of the shop's tables"


def open_shop(spark: SparkSession, location: str) -> Shop:
    """Load the shop from a directory of ``<table>.parquet`` files, a previous job's output or a JDBC URL."""
    if location.startswith("jdbc:"):
        return Shop(partial(Database.from_settings(spark, location).read, spark))
    return (
        Warehouse(spark, location).shop
        if _read_latest_state(spark, location)
        else Shop(partial(read_table, spark, location))
    )


class Warehouse:
    """Versioned tables stored under ``root``, layered over the initial snapshot at ``opening``.

    If ``root`` is omitted, output goes to a new directory under the session's shared directory.
    Concurrent writers to the same root are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, opening: str | None = None
    ):
        self.spark = configure_session(spark)
        self.root = (root or new_scratch_folder(spark)).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._has_new_documents = False
        empty_state = {
            "version": 0,
            "opening": None,
            "tables": {},
            "exports": {},
            "notes": {},
        }
        self._state = _read_latest_state(spark, self.root) or empty_state
        if opening:
            self._start_from(opening)
        self._opening = _load_initial_shop(spark, self._state)

    @property
    def shop(self) -> Shop:
        """The current view of the shop's tables."""
        return Shop(
            lambda table: self.read(table).select(*TABLES[table]), self._last_id
        )

    @property
    def notes(self) -> dict:
        """Small metadata values committed along with the tables, such as a stream's clock."""
        return self._state["notes"]

    def has(self, table: str) -> bool:
        """Return whether the table has been written or modified in this warehouse."""
        return table in self._state["tables"]

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table, including staged changes."""
        return _read_table(self.spark, self.root, self._state, self._opening, table)

    def added(self, table: str) -> DataFrame:
        """Return the rows appended since the initial snapshot, for a shop table with an ``id`` column."""
        entry = self._state["tables"][table]
        written_df = _read_parquet(
            self.spark, self.root, entry["schema"], entry["paths"]
        )
        return (
            written_df
            if entry["extends_opening"]
            else written_df.where(col("id") > self._opening.last_id(table))
        )

    def export_path(self, name: str) -> str:
        """Return the path to the current version of a JSON export."""
        return f"{self.root}/{self._state['exports'][name]['path']}"

    def read_export(self, name: str) -> DataFrame:
        """Read an export of JSON records with its stored schema."""
        return self.spark.read.json(
            self.export_path(name),
            self._state["exports"][name]["schema"],
            mode="FAILFAST",
        )

    def reserve_for(self, purpose: str) -> None:
        """Reserve the warehouse for ``purpose``, raising ``ValueError`` if it is reserved for another.

        Jobs with different purposes would otherwise skip or reprocess each other's requests.
        """
        if (reserved_purpose := self.notes.setdefault("purpose", purpose)) != purpose:
            raise ValueError(
                f"{self.root} keeps {reserved_purpose}; choose another output folder for {purpose}"
            )

    def seeded(self, table: str, seed_fn: Callable[[Shop], DataFrame]) -> DataFrame:
        """Read a derived table, staging its initial contents from ``seed_fn`` on first use."""
        if not self.has(table):
            self.stage({table: Replace(seed_fn(self.shop))})
        return self.read(table)

    def unseen(self, requests_df: DataFrame, ledger_table: str, key: str) -> DataFrame:
        """Return the requests not yet recorded in ``ledger_table``, which makes reruns idempotent.

        Ids increase with arrival order, so Parquet statistics usually let the scan skip most of a large ledger.
        The remaining rows are filtered by request id at the scan, so only matches reach the anti join.
        """
        if not self.has(ledger_table):
            return requests_df
        recent_keys_df = (
            self.read(ledger_table)
            .select(key)
            .where(col(key) >= requests_df.agg(F.min(key)).scalar())
        )
        return requests_df.distinct().join(
            filter_by_keys(recent_keys_df, requests_df, key), key, "left_anti"
        )

    def stage(self, changes: Changes) -> None:
        """Write ``changes`` concurrently. They are visible only to this instance until the next commit."""
        entries = run_concurrently(
            self.spark, *(partial(self._write, *change) for change in changes.items())
        )
        for (name, change), entry in zip(changes.items(), entries):
            self._state[
                (
                    "exports"
                    if isinstance(change, JsonRecords | JsonDocument)
                    else "tables"
                )
            ][name] = entry
        self._has_new_documents |= any(
            isinstance(change, JsonDocument) for change in changes.values()
        )

    def commit(self) -> None:
        """Atomically make all staged changes visible to readers."""
        self._state["version"] += 1
        manifest_path = _version_path(self.root, self._state["version"])
        self._files.write_bytes(
            manifest_path, json.dumps(self._state, indent=1).encode()
        )
        if self._has_new_documents:
            self.join_documents()

    def join_documents(self) -> None:
        """Assemble the current version of each JSON document into ``<name>.json``."""
        for name, export in self._state["exports"].items():
            if "envelope" in export:
                assemble_document(
                    self._files,
                    self.export_path(name),
                    export["envelope"],
                    f"{self.root}/{name}.json",
                )
        self._has_new_documents = False

    def publish(self, changes: Changes) -> "Warehouse":
        """Stage ``changes`` and commit."""
        self.stage(changes)
        self.commit()
        return self

    def _start_from(self, opening: str) -> None:
        """Pin the initial snapshot at its current version, or validate its path against the recorded one."""
        if opening.startswith("jdbc:"):
            raise ValueError(
                "Changes need an opening snapshot that stays as it is; extract the database first"
            )
        snapshot_path = HadoopFileSystem(self.spark, opening).absolute(opening)
        if self._state["version"] and snapshot_path == self._files.absolute(self.root):
            return
        snapshot = self._state["opening"] or {
            "folder": snapshot_path,
            "state": _read_latest_state(self.spark, snapshot_path),
        }
        if snapshot["folder"] != snapshot_path:
            raise ValueError(
                f"{self.root} holds changes to {snapshot['folder']}; choose another output folder"
            )
        self._state["opening"] = snapshot

    def _write(self, name: str, change: Change) -> dict:
        """Write one change and return the updated manifest entry for its table or export."""
        schema = ", ".join(f"{column} {dtype}" for column, dtype in change.rows.dtypes)
        in_snapshot = name in SNAPSHOT_TABLES and bool(self._state["opening"])
        entry = self._state["tables"].get(
            name, {"schema": schema, "extends_opening": in_snapshot, "paths": []}
        )
        match change:
            case JsonDocument(df, item, order, envelope):
                write_items(
                    df, item, order, f"{self.root}/{(path := _new_folder(name))}"
                )
                return {"path": path, "envelope": envelope}
            case JsonRecords(df):
                df.write.json(
                    f"{self.root}/{(path := _new_folder(name))}", ignoreNullFields=False
                )
                return {"path": path, "schema": schema}
            case Replace(df):
                return {
                    "schema": schema,
                    "extends_opening": False,
                    "paths": [self._write_rows(name, df)],
                }
            case Upsert(df, key_columns) if entry["extends_opening"]:
                unchanged_df = bloom_anti_join(
                    self.read(name), change.keys, key_columns
                )
                return self._write(name, Replace(union_by_name(unchanged_df, df)))
            case Upsert(df, key_columns) if entry["paths"]:
                path, retained_paths = run_concurrently(
                    self.spark,
                    partial(self._write_rows, name, df),
                    partial(self._without, name, change.keys, key_columns),
                )
                return entry | {"paths": [*retained_paths, path]}
            case Append(df) | Upsert(df):
                return entry | {"paths": [*entry["paths"], self._write_rows(name, df)]}

    def _write_rows(self, table: str, df: DataFrame) -> str:
        path = _new_folder(table)
        df.write.parquet(
            f"{self.root}/{path}", compression=get_parquet_codec(self.spark)
        )
        return path

    def _without(
        self, table: str, keys_df: DataFrame, key_columns: list[str]
    ) -> list[str]:
        """Return the table's paths after dropping rows that match ``keys_df``. Only affected files are rewritten."""
        entry = self._state["tables"][table]
        matched_df = (
            self.read(table)
            .select(*key_columns, "_metadata.file_name")
            .join(keys_df, key_columns, "left_semi")
        )
        affected_files = {
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        }
        if not affected_files:
            return entry["paths"]
        paths_by_name = {
            file.rpartition("/")[2]: file
            for path in entry["paths"]
            for file in self._files_at(path)
        }
        affected_df = _read_parquet(
            self.spark,
            self.root,
            entry["schema"],
            [paths_by_name.pop(file) for file in sorted(affected_files)],
        )
        return [
            *paths_by_name.values(),
            self._write_rows(
                table, affected_df.join(keys_df, key_columns, "left_anti")
            ),
        ]

    def _files_at(self, path: str) -> list[str]:
        if path.endswith(".parquet"):
            return [path]
        return [f"{path}/{name}" for name in self._files.names(f"{self.root}/{path}")]

    def _last_id(self, table: str) -> int:
        """Return the maximum id in a table, or 0 if it is empty.

        Ids increase monotonically, so for append-only tables the latest non-empty directory has the maximum.
        """
        entry = self._state["tables"].get(table, {"extends_opening": True, "paths": []})
        if not entry["extends_opening"]:
            return get_max_id(self.read(table)) or 0
        for path in reversed(entry["paths"]):
            if (
                max_id := get_max_id(
                    _read_parquet(self.spark, self.root, entry["schema"], [path])
                )
            ) is not None:
                return max_id
        return self._opening.last_id(table) if self._state["opening"] else 0


def _read_table(
    spark: SparkSession, root: str, state: dict, opening: Shop, table: str
) -> DataFrame:
    if entry := state["tables"].get(table):
        written_df = _read_parquet(spark, root, entry["schema"], entry["paths"])
        return (
            union_by_name(getattr(opening, table), written_df)
            if entry["extends_opening"]
            else written_df
        )
    if table not in TABLES or not state["opening"]:
        raise MissingTableError(
            f"{root} has no table {table}, only {sorted(state['tables'])}"
        )
    return getattr(opening, table)


def _load_initial_shop(spark: SparkSession, state: dict) -> Shop:
    """Load the initial snapshot's tables as of the version recorded in ``state``."""
    match state["opening"]:
        case None:
            return Shop.of()
        case {"folder": folder, "state": None}:
            return Shop(partial(read_table, spark, folder))
        case {"folder": folder, "state": snapshot_state}:
            base_shop = _load_initial_shop(spark, snapshot_state)
            return Shop(
                lambda table: _read_table(
                    spark, folder, snapshot_state, base_shop, table
                ).select(*TABLES[table])
            )


def _read_parquet(
    spark: SparkSession, root: str, schema: str, paths: list[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*(f"{root}/{path}" for path in paths))


def _new_folder(name: str) -> str:
    return f"data/{name}/{uuid.uuid4().hex}"


def _read_latest_state(spark: SparkSession, root: str) -> dict | None:
    """Read the latest manifest, or return None if nothing has been committed.

    Versions are consecutive from 1, so an exponential search finds the latest in a few existence checks.
    """
    fs = HadoopFileSystem(spark, root)

    def is_missing(version: int) -> bool:
        return not fs.exists(_version_path(root, version))

    upper_bound = next(2**exponent for exponent in count() if is_missing(2**exponent))
    latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
    return (
        json.loads(fs.read_text(_version_path(root, latest_version)))
        if latest_version
        else None
    )


def _version_path(root: str, version: int) -> str:
    return f"{root}/versions/{version:012d}.json"
