"""Data quality check suites for the star schema and date-window job tables."""

from flagfall.quality.checks import (
    RelationshipCheck,
    Suite,
    accepted_values,
    non_negative,
    not_null,
    positive,
    row_count_positive,
    unique,
    unique_combination,
)
from flagfall.services import TAXI_SERVICES

_SERVICE_TYPE_CHECK = accepted_values(
    "service_type", [service.label for service in TAXI_SERVICES]
)
_TRIP_GRAIN_CHECKS = [
    *not_null(
        "trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"
    ),
    unique("trip_id"),
    _SERVICE_TYPE_CHECK,
]

STAR_SCHEMA_CHECKS: Suite = {
    "payment_type_lookup": [*not_null("payment_type"), unique("payment_type")],
    "stg_green": not_null("vendor_id", "pickup_datetime"),
    "stg_yellow": not_null("vendor_id", "pickup_datetime"),
    "trips_enriched": _TRIP_GRAIN_CHECKS,
    "dim_zones": [*not_null("location_id"), unique("location_id")],
    "dim_vendors": [*not_null("vendor_id"), unique("vendor_id")],
    "fct_trips": [
        *_TRIP_GRAIN_CHECKS,
        RelationshipCheck("pickup_location_id", "dim_zones", "location_id"),
        RelationshipCheck("dropoff_location_id", "dim_zones", "location_id"),
    ],
    "monthly_zone_revenue": [
        *not_null("pickup_zone", "revenue_month", "service_type"),
        *not_null("revenue_monthly_total_amount", "total_monthly_trips"),
        unique_combination("pickup_zone", "revenue_month", "service_type"),
        _SERVICE_TYPE_CHECK,
    ],
}

WINDOW_CHECKS: Suite = {
    "payment_lookup": [
        *not_null("payment_type_id", "payment_type_name"),
        unique("payment_type_id"),
    ],
    "clean_trips": [
        *not_null(
            "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"
        ),
        *not_null("fare_amount", "taxi_type"),
        accepted_values("taxi_type", [service.name for service in TAXI_SERVICES]),
        non_negative("trip_distance"),
        row_count_positive(),
    ],
    "trips_report": [
        *not_null("pickup_datetime", "taxi_type"),
        positive("trip_count"),
        row_count_positive(),
    ],
}
