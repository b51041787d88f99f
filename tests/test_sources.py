"""Tests for reading inputs and publishing outputs atomically."""

import json
import os
import random
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.support.tables import assert_same_rows, to_tuples, write_shop
from tillworks import plans
from tillworks.schemas import SchemaError
from tillworks.session import new_scratch_folder, get_shared_folder
from tillworks.sources.changes import Append, JsonDocument, Replace, Upsert
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse, open_shop


def categories(spark, *rows):
    return spark.createDataFrame(rows, "id bigint, name string").coalesce(1)


def test_missing_column_raises_schema_error(spark, tmp_path):
    categories(spark, (1, "Lamp")).write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(SchemaError, match="price"):
        read_table(spark, str(tmp_path), "products")


def test_partition_column_passes_schema_validation(spark, tmp_path):
    categories(spark, (1, "Toys")).write.parquet(
        str(tmp_path / "categories.parquet"), partitionBy="id"
    )
    assert to_tuples(read_table(spark, str(tmp_path), "categories")) == [(1, "Toys")]


def test_directory_without_committed_files_reads_as_empty_table(spark, tmp_path):
    staging_dir = tmp_path / "categories.parquet" / "_temporary"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_text("made up: half a file")
    assert read_table(spark, str(tmp_path), "categories").isEmpty()


def test_zero_byte_file_is_accepted(spark, awkward_dir, tmp_path):
    (tmp_path / "1.csv").write_text("Toys,Kite,3\n")
    (tmp_path / "2.csv").touch()
    assert_same_rows(
        plans.catalog_upload_precheck(spark, awkward_dir, str(tmp_path)),
        [(1, None, 1), (2, None, 0)],
    )


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_appends_and_upserts_apply_on_top_of_base_snapshot(spark, tmp_path):
    rng, expected = random.Random(7), {key: "opening" for key in range(6)}
    snapshot_dir = write_shop(tmp_path / "in", categories=list(expected.items()))
    root = str(tmp_path / "out")
    for step in range(9):
        if step % 3 == 0:
            updates, deleted_keys = {100 + step: "appended"}, []
            change = Append(categories(spark, *updates.items()))
        else:
            updates, deleted_keys = dict.fromkeys(
                rng.sample([*range(8), 100], 3), f"step {step}"
            ), rng.sample(range(8), 3)
            deletes_df = categories(
                spark, *((key, "") for key in [*deleted_keys, *updates])
            )
            change = Upsert(categories(spark, *updates.items()), ["id"], deletes_df)
        expected = {
            key: name for key, name in expected.items() if key not in deleted_keys
        } | updates
        Warehouse(spark, root, snapshot_dir).publish({"categories": change})
        assert_same_rows(open_shop(spark, root).categories, expected.items())
    assert open_shop(spark, root).last_id("categories") == 106


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    four_partition_df = spark.range(0, 40, 1, 4).selectExpr("id", "0 AS n")
    warehouse = Warehouse(spark, str(tmp_path)).publish(
        {"marks": Replace(four_partition_df)}
    )
    original_files = set(warehouse.read("marks").inputFiles())
    warehouse.publish(
        {"marks": Upsert(spark.range(38, 41).selectExpr("id", "1 AS n"), ["id"])}
    )
    assert len(original_files & set(warehouse.read("marks").inputFiles())) == 3
    assert_same_rows(
        warehouse.read("marks"), [(key, int(key >= 38)) for key in range(41)]
    )


def test_publish_commits_nothing_if_one_table_fails(spark, tmp_path):
    root = str(tmp_path)
    Warehouse(spark, root).publish(
        {
            "one": Replace(spark.range(1)),
            "report": JsonDocument(spark.range(1), col("id"), ["id"]),
        }
    )
    failing_df = spark.range(1).select(
        raise_error("made to fail").cast("bigint").alias("id")
    )
    changes = {
        "one": Replace(spark.range(5)),
        "two": Replace(failing_df),
        "report": JsonDocument(spark.range(5), col("id"), ["id"]),
    }
    with pytest.raises(PySparkException, match="made to fail"):
        Warehouse(spark, root).publish(changes)
    assert to_tuples(Warehouse(spark, root).read("one")) == [(0,)]
    assert not Warehouse(spark, root).has("two")
    assert json.loads((tmp_path / "report.json").read_text()) == {"statistics": [0]}


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_writer = Warehouse(spark, str(tmp_path))
    other_writer = Warehouse(spark, str(tmp_path))
    other_writer.publish({"numbers": Replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"numbers": Replace(spark.range(2))})
    assert Warehouse(spark, str(tmp_path)).read("numbers").count() == 1


def test_output_rejects_different_base_snapshot(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "out"), str(tmp_path / "first")).commit()
    with pytest.raises(ValueError, match="another output folder"):
        Warehouse(spark, str(tmp_path / "out"), str(tmp_path / "second"))


def test_output_used_as_base_snapshot_is_pinned(spark, tmp_path):
    snapshot_dir = write_shop(tmp_path / "stored", products=[(1, "Lamp", Decimal(1))])
    january_dir = str(tmp_path / "january")
    february_dir = str(tmp_path / "february")
    Warehouse(spark, january_dir, snapshot_dir).publish(
        {"categories": Append(categories(spark, (1, "Toys")))}
    )
    Warehouse(spark, february_dir, january_dir).publish(
        {"categories": Append(categories(spark, (2, "Pets")))}
    )
    Warehouse(spark, january_dir).publish(
        {"categories": Append(categories(spark, (2, "Too late")))}
    )
    assert_same_rows(
        open_shop(spark, february_dir).categories, [(1, "Toys"), (2, "Pets")]
    )
    assert open_shop(spark, february_dir).last_id("products") == 1


@pytest.mark.parametrize("names", [[], [""], [f'{i} "é🎁"\n,]\\' for i in range(300)]])
def test_json_document_items_are_sorted(sliced_spark, tmp_path, names):
    df = sliced_spark.createDataFrame([(name,) for name in names], "name string")
    Warehouse(sliced_spark, str(tmp_path)).publish(
        {"names": JsonDocument(df, col("name"), ["name"], "all")}
    )
    assert json.loads((tmp_path / "names.json").read_text("utf-8")) == {
        "all": sorted(names)
    }
