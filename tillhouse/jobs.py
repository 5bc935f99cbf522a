"""Registry of jobs that can be run by name.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs
that write tables or models also take an `output_dir`, and jobs that train on historical data take
a `cutoff` date.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Modules that define jobs, grouped by subject.
SUBJECTS = {
    "Warehouse": (
        "plans.tables",
        "plans.updates",
        "plans.history",
        "plans.export",
        "plans.releases",
        "plans.keyed_star",
        "plans.erasure",
    ),
    "Record entry": ("intake.sellers", "intake.order_lines", "sources.wide_table"),
    "Data quality": (
        "quality.profiling",
        "quality.quarantine",
        "quality.audits",
        "quality.resends",
        "quality.corrections",
        "quality.drift",
    ),
    "Sales": (
        "reports.sales",
        "reports.bridge",
        "reports.products",
        "reports.substitutes",
        "reports.buyers",
        "reports.estimates",
    ),
    "Finance": ("reports.finance",),
    "Service": ("reports.delivery", "reports.sellers", "reports.reviews"),
    "Places": ("geo.places", "geo.logistics"),
    "Networks": ("graphs.copurchases", "graphs.identities", "graphs.attribution"),
    "Streams": ("streaming.submissions", "streaming.orders", "streaming.stalls"),
    "Models": (
        "models.delivery",
        "models.freight",
        "models.reviews",
        "models.buyers",
        "models.recommendations",
        "models.categories",
        "models.demand",
        "models.anomalies",
    ),
    "Single steps": ("plans.steps", "intake.steps"),
}


def get_jobs_by_subject(subject: str) -> dict[str, Job]:
    """Return the jobs for a subject, keyed by name."""
    modules = (import_module(f"tillhouse.{name}") for name in SUBJECTS[subject])
    return {
        name: f
        for module in modules
        for name, f in vars(module).items()
        if _is_job(f, module)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for subject in SUBJECTS
        for name, job in get_jobs_by_subject(subject).items()
    }


def _is_job(member: object, module: object) -> bool:
    if not inspect.isfunction(member) or inspect.getmodule(member) is not module:
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not member.__name__.startswith("_")
