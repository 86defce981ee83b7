"""Registry of the jobs that run over a directory of input tables, keyed by name.

A job is a public function ``name(spark, input_dir, ...)`` in one of the modules below. It returns
a DataFrame, and the first line of its docstring serves as its description.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coverlake.analytics import jobs as analytics
from coverlake.governance import jobs as governance
from coverlake.layers import jobs as layers
from coverlake.plans import history, upserts
from coverlake.quality import jobs as quality
from coverlake.sources import jobs as sources
from coverlake.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sources,
        layers,
        upserts,
        history,
        streaming,
        quality,
        analytics,
        governance,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "input_dir" in inspect.signature(function).parameters
}
