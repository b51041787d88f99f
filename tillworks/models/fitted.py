"""Shared representation of fitted models and their persistence between runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.sources.changes import Replace
from tillworks.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FittedModel:
    """Model parameters: a table of any size keyed by word, customer or courier, plus shop-wide constants."""

    table: DataFrame
    constants: dict[str, float | None]


def load_or_fit(
    warehouse: Warehouse, name: str, fit: Callable[[], FittedModel], refit: bool = False
) -> FittedModel:
    """Load the model saved under ``name``. Fit and stage a new one if none exists or ``refit`` is set."""
    if refit or not warehouse.has(name):
        model = fit()
        warehouse.stage({name: Replace(model.table)})
        warehouse.notes[name] = model.constants
    return FittedModel(warehouse.read(name), warehouse.notes[name])
