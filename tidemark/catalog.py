"""Registry of jobs and the DuckDB reference SQL used to verify their results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from tidemark.plans.access import jobs as access
from tidemark.plans.books import jobs as books
from tidemark.plans.candles import jobs as candles
from tidemark.plans.ingest import jobs as ingest
from tidemark.plans.models import jobs as models
from tidemark.plans.networks import jobs as networks
from tidemark.plans.quality import jobs as quality
from tidemark.plans.responses import jobs as responses
from tidemark.plans.steps import jobs as steps
from tidemark.plans.valuation import jobs as valuation
from tidemark.streaming import jobs as streaming

_JOB_MODULES = (
    ingest,
    responses,
    access,
    valuation,
    books,
    candles,
    quality,
    networks,
    models,
    streaming,
    steps,
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``jobs`` modules, keyed by name and ordered by module."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL query."""
    return name in _load_sql_files()


def get_reference_sql(name: str) -> str:
    """Return the query in ``<name>.sql``, with its ``-- uses:`` dependencies prepended as CTEs."""
    *dependencies, _ = dict.fromkeys(_resolve_sql_dependencies(name))
    if not dependencies:
        return _load_sql_files()[name]
    ctes = ",\n".join(f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"


def _resolve_sql_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        resolved for dep in direct_deps for resolved in _resolve_sql_dependencies(dep)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
