"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from skyledger import plans, streaming


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in the job packages whose first parameter is ``spark``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                takes_session = (
                    next(iter(inspect.signature(function).parameters), None) == "spark"
                )
                if (
                    takes_session
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs
