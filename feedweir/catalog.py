"""Registry of jobs that run on a data directory, by name. Each takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedweir.analytics import customers, revenue, sketches, weather, weather_series
from feedweir.jobs import (
    checked_loads,
    database,
    derived_tables,
    end_to_end,
    publish,
    purge,
    upkeep,
    weather_tables,
)
from feedweir.models import customers as customer_models
from feedweir.models import demand, recommend, stations
from feedweir.models import weather as weather_models
from feedweir.quality import checks, delivery, payloads
from feedweir.streaming import (
    await_parents,
    checked,
    checked_retail,
    evolution,
    ingest,
    live_retail,
    live_weather,
    recovery,
)

_MODULES = (
    *(ingest, checked, evolution, recovery, live_weather, live_retail, await_parents),
    *(checked_retail, database),
    *(
        publish,
        end_to_end,
        weather_tables,
        checked_loads,
        purge,
        derived_tables,
        upkeep,
    ),
    *(checks, payloads, delivery),
    *(revenue, customers, weather, weather_series, sketches),
    *(weather_models, stations, demand, customer_models, recommend),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
