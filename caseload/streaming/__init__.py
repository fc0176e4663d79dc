"""Structured Streaming jobs over incident files as they arrive."""

from caseload.streaming.bursts import read_bursts, start_bursts, streaming_incident_bursts
from caseload.streaming.incidents import (
    incremental_incident_ingest,
    incident_stream,
    ingest_stream,
    read_counts,
    running_closure_totals,
    running_victim_age_groups,
    start_counts,
    start_weapon_station_counts,
    streaming_closure_totals,
    streaming_victim_age_groups,
    streaming_weapon_station_counts,
)

__all__ = [
    "incident_stream",
    "incremental_incident_ingest",
    "ingest_stream",
    "read_bursts",
    "read_counts",
    "running_closure_totals",
    "running_victim_age_groups",
    "start_bursts",
    "start_counts",
    "start_weapon_station_counts",
    "streaming_closure_totals",
    "streaming_incident_bursts",
    "streaming_victim_age_groups",
    "streaming_weapon_station_counts",
]
