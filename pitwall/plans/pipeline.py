"""The end-to-end delivery pipeline: ingest a delivery, then refresh the presentation layer."""

from __future__ import annotations

import datetime as dt

from pitwall.functions.columns import utc_now
from pitwall.plans import ingest, presentation
from pitwall.plans.lake import Lake


def process_delivery(
    lake: Lake,
    archive,
    file_date: str,
    data_source: str = "",
    run_at: dt.datetime | None = None,
    count_rows: bool = False,
) -> list[tuple[str, int, int]]:
    """Ingest the eight feeds of one delivery, then run the four presentation refreshes."""
    run_at = run_at or utc_now()
    report = ingest.ingest_delivery(lake, archive, file_date, data_source, run_at, count_rows)
    presentation.refresh_delivery(lake, file_date, run_at)
    return report


def replay(lake: Lake, archive, upto: str | None = None, data_source: str = "", reset: bool = True) -> list[str]:
    """Empty both layers, then process every delivery (up to ``upto``) in date order.

    Replaying from the start always ends in the same state, so a stopped run is simply
    started again.
    """
    if reset:
        lake.reset_layers()
    done = []
    for file_date in archive.deliveries():
        if upto is not None and file_date > upto:
            break
        process_delivery(lake, archive, file_date, data_source)
        done.append(file_date)
    return done


def ingest_only(lake: Lake, archive, upto: str | None = None, feeds=None, data_source: str = "") -> list[str]:
    """Load deliveries up to ``upto`` into the processed layer only (no presentation refresh)."""
    lake.reset_layers()
    done = []
    for file_date in archive.deliveries():
        if upto is not None and file_date > upto:
            break
        run_at = utc_now()
        for feed in feeds or ingest.FEED_ORDER:
            ingest.ingest_feed(lake, archive, feed, file_date, data_source, run_at)
        done.append(file_date)
    return done
