"""Helpers for validating a job's result against whichever independent reference is available."""

import tomllib
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from tests.support.one_by_one import ReferenceShop

INTERFACES = tomllib.loads(
    Path(__file__).with_name("interfaces.toml").read_text("utf-8")
)


def create_job_input_view(job: str, shop: ReferenceShop, folder: Path) -> str:
    """Create ``folder`` with symlinks to only the job's declared input tables."""
    folder.mkdir(parents=True)
    for table in INTERFACES[job]["reads"].split():
        (folder / f"{table}.parquet").symlink_to(Path(shop.folder, f"{table}.parquet"))
    return str(folder)


def run_concurrently(func: Callable, cases: Iterable[tuple]) -> dict[tuple, Future]:
    """Run ``func(*case)`` for all cases in parallel and wait. On tiny tables a single job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, *case) for case in cases}


def get_selected_cases(request, *param_names: str) -> list[tuple]:
    """Return the distinct value tuples for ``param_names`` across the requesting module's selected tests."""
    module_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return list(
        dict.fromkeys(
            tuple(params[name] for name in param_names)
            for params in module_params
            if params.keys() >= set(param_names)
        )
    )
