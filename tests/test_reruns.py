"""Tests that jobs which modify tables support reruns, interruption and incremental input."""

import json
from datetime import date
from pathlib import Path

import pytest
from tests.support.tables import assert_same_rows, write_shop
from tillworks import plans
from tillworks.schemas import LOGS
from tillworks.sources.warehouse import open_shop

FULL_INPUT_JOBS = ["catalog_import", "order_settlement"]
PREVIEW_JOBS = [
    "catalog_category_upsert",
    "catalog_new_links",
    "catalog_new_products",
    "order_new_lines",
]


def split_requests_at_median(shop, base_dir: Path, column: str) -> list[str]:
    """Split each request log at the median of ``column``, write both halves and return their directories."""
    halves = [{}, {}]
    for table in LOGS:
        rows = [
            tuple(vars(row).values())
            for row in sorted(
                getattr(shop, table), key=lambda row: getattr(row, column)
            )
        ]
        halves[0][table], halves[1][table] = (
            rows[: len(rows) // 2],
            rows[len(rows) // 2 :],
        )
    return [
        write_shop(base_dir / f"slice{i}", **tables) for i, tables in enumerate(halves)
    ]


def test_jobs_with_overlapping_requests_cannot_share_output_dir(
    spark, awkward, tmp_path
):
    plans.apply_payments(spark, awkward.folder, str(tmp_path))
    for job in (plans.order_state_merge, plans.order_new_lines):
        with pytest.raises(ValueError, match="another output folder"):
            job(spark, awkward.folder, str(tmp_path))


def test_late_arriving_log_rows_are_appended_to_their_date_partition(
    spark, awkward, tmp_path
):
    first_dir, second_dir = split_requests_at_median(awkward, tmp_path, "logged_at")
    output_dir = tmp_path / "logs"
    plans.request_log_compaction(spark, first_dir, str(output_dir))
    written_files = {
        file: file.stat().st_mtime_ns for file in output_dir.rglob("part-*")
    }
    plans.request_log_compaction(spark, second_dir, str(output_dir))
    assert written_files == {file: file.stat().st_mtime_ns for file in written_files}

    written_files = set(output_dir.rglob("part-*"))
    report_df = plans.request_log_compaction(spark, awkward.folder, str(output_dir))
    assert written_files == set(output_dir.rglob("part-*"))
    for log in LOGS:
        assert_same_rows(
            getattr(open_shop(spark, str(output_dir)), log),
            [vars(row).values() for row in getattr(awkward, log)],
        )
        daily_counts_df = (
            spark.read.parquet(str(output_dir / f"{log}.parquet"))
            .groupBy("log_date")
            .count()
        )
        assert_same_rows(
            daily_counts_df,
            report_df.where(report_df.log_name == log).select("log_date", "kept_rows"),
        )
