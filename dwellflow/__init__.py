"""Footfall analytics on Apache Spark: extract visits from device sightings and aggregate them into reports."""

from dwellflow.operators.grid import Grid
from dwellflow.operators.visits import extract_visits, extract_visits_with_open
from dwellflow.reports.daily import daily_kpis
from dwellflow.reports.traffic import (
    bounce_rate,
    come_in_rate,
    departures,
    passer_flow,
    passer_flow_for,
)
from dwellflow.reports.views import register_views
from dwellflow.rules import StayLimits, VisitRule

__all__ = [
    "Grid",
    "StayLimits",
    "VisitRule",
    "bounce_rate",
    "come_in_rate",
    "daily_kpis",
    "departures",
    "extract_visits",
    "extract_visits_with_open",
    "passer_flow",
    "passer_flow_for",
    "register_views",
]
