"""Definitions of the yellow, green and FHV services and their service-specific columns."""

from dataclasses import dataclass

from flagfall import schemas


@dataclass(frozen=True, eq=False)
class Service:
    """A car service. ``pickup``, ``dropoff`` and ``reporter`` are column names in its source files.

    The ``reporter`` column identifies who submitted the record: a meter vendor or a dispatching base.
    """

    name: str
    pickup: str
    dropoff: str
    reporter: str
    columns: schemas.Columns

    @property
    def label(self) -> str:
        """The capitalized service name used in the star schema."""
        return self.name.capitalize()

    @property
    def raw_table(self) -> str:
        """The raw table name, which is also the prefix of the service's file names."""
        return f"{self.name}_tripdata"


YELLOW = Service(
    "yellow",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "vendorid",
    schemas.YELLOW_TRIPS,
)
GREEN = Service(
    "green",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "vendorid",
    schemas.GREEN_TRIPS,
)
FHV = Service(
    "fhv",
    "pickup_datetime",
    "dropoff_datetime",
    "dispatching_base_num",
    schemas.FHV_TRIPS,
)

TAXI_SERVICES = (YELLOW, GREEN)
ALL_SERVICES = (YELLOW, GREEN, FHV)


def get_taxi_service(name: str) -> Service:
    """Look up a taxi service by name. Raise ``ValueError`` unless the name is ``yellow`` or ``green``."""
    for service in TAXI_SERVICES:
        if service.name == name:
            return service
    raise ValueError(f"unknown taxi service {name!r}: choose yellow or green")
