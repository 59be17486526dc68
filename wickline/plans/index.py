"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickline.plans import (
    candle_studies,
    candles,
    catalog,
    dashboard,
    feed,
    learning,
    live,
    monitoring,
    tick_studies,
    ticks,
    upkeep,
)

_PLAN_MODULES = (
    feed,
    catalog,
    ticks,
    candles,
    dashboard,
    upkeep,
    live,
    monitoring,
    tick_studies,
    candle_studies,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
