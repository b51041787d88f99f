"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest
from tillworks.cli import JOBS, build_parser


def test_every_job_has_help_text(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([job, "--help"])
        assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_publishing_job_requires_output_dir():
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["order_intake", "--data-dir", "shop"])
