"""Write operations on a job's output. A job can pass several to a single ``Warehouse.publish`` call."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows``, whose keys must not already exist in the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing existing rows with the same key.

    To also delete rows, set ``removed`` to all keys being deleted or replaced.
    """

    rows: DataFrame
    key: list[str]
    removed: DataFrame | None = None

    @property
    def keys(self) -> DataFrame:
        """The keys whose existing rows are deleted or replaced."""
        return (self.rows if self.removed is None else self.removed).select(self.key)


@dataclass(frozen=True)
class JsonRecords:
    """Export one JSON object per row, preserving the order of ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class JsonDocument:
    """Export a single JSON document, ``{envelope: [item, ...]}``, to ``<name>.json``."""

    rows: DataFrame
    item: Column
    order: list
    envelope: str = "statistics"


Change = Replace | Append | Upsert | JsonRecords | JsonDocument
Changes = dict[str, Change]
