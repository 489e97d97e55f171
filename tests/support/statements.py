"""DuckDB reference queries defined alongside the jobs, keyed by job name."""

import importlib
import pkgutil

from grainbook import plans, streaming

_MODULES = [
    module.name
    for package in (plans, streaming)
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
]

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in _MODULES
    if module.endswith(".duckdb_sql")
    for name, statement in vars(importlib.import_module(module)).items()
    if name.endswith("_SQL")
}
