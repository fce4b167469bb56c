"""Job registry. A job is a public function that requires only ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chaincrew.plans.charts import archive, previews, publishing, tables
from chaincrew.plans.loading import (
    charting,
    play_tables,
    provider_files,
    raw,
    revisions,
    seasons,
    team_weeks,
    timetable,
)
from chaincrew.plans.models import (
    drive_chain,
    forecasts,
    fourth_downs,
    game_flow,
    predictions,
    ratings,
    styles,
)
from chaincrew.plans.players import on_field, passing, rushing, sketches
from chaincrew.plans.quality import audits, validation
from chaincrew.plans.teams import (
    efficiency,
    play_design,
    possessions,
    spread,
    tendencies,
)
from chaincrew.streaming import ingest, passers, teams

Job = Callable[..., DataFrame]

_MODULES_BY_TOPIC = {
    "charts": (publishing, tables, archive),
    "single charts": (previews,),
    "loading": (raw, play_tables),
    "updates": (provider_files, seasons, revisions, charting, team_weeks, timetable),
    "quality": (validation, audits),
    "teams": (efficiency, possessions, tendencies, play_design, spread),
    "players": (passing, rushing, on_field, sketches),
    "models": (
        ratings,
        drive_chain,
        predictions,
        styles,
        fourth_downs,
        game_flow,
        forecasts,
    ),
    "streaming": (ingest, teams, passers),
}


def _is_job(function: Callable) -> bool:
    required_params = [
        parameter.name
        for parameter in inspect.signature(function).parameters.values()
        if parameter.default is parameter.empty
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")


JOBS_BY_TOPIC: dict[str, dict[str, Job]] = {
    topic: {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }
    for topic, modules in _MODULES_BY_TOPIC.items()
}

JOBS: dict[str, Job] = {
    name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()
}
