"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rehome import (
    addresses,
    audits,
    hierarchy,
    history,
    learning,
    legacy,
    listings,
    maintenance,
    migration,
    previews,
    streaming,
)

PACKAGES = (
    migration,
    audits,
    maintenance,
    addresses,
    history,
    hierarchy,
    listings,
    streaming,
    learning,
    legacy,
    previews,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
