"""Export reports as single JSON documents, such as ``{"statistics": [...]}``."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, length, lit, substr, to_json

from tillworks.sources.files import HadoopFileSystem


def write_items(rows: DataFrame, item: Column, sort_columns: list, folder: str) -> None:
    """Sort the rows and serialize each ``item`` to JSON on the executors, writing part files ready to concatenate."""
    json_array = to_json(array(item), {"ignoreNullFields": "false"})
    line = concat(lit(","), substr(json_array, lit(2), length(json_array) - 2))
    rows.orderBy(*sort_columns).select(line).write.text(folder, compression="none")


def assemble_document(
    fs: HadoopFileSystem, folder: str, envelope: str, path: str
) -> None:
    """Overwrite ``path`` with ``{envelope: [item, ...]}``, streaming the part files once through a fixed-size buffer."""
    parts = [
        f"{folder}/{name}" for name in sorted(fs.names(folder), key=_parse_part_number)
    ]
    fs.join(path, parts, f"{{{json.dumps(envelope)}: [\n", "]}\n", skip=len(","))


def _parse_part_number(name: str) -> tuple[int, int]:
    """Parse the task number and file counter from a name like part-00007-<job>-c002.txt."""
    return int(name.split("-")[1]), int(name.removesuffix(".txt").rpartition("-c")[2])
