"""Jobs that read the planning system's stores using its native table and column names."""

from __future__ import annotations

from os import PathLike

from millrace.jobs.marts import LABOR_HOURS, PURCHASING, publish_marts
from millrace.sources import schemas
from millrace.sources.extracts import (
    VENDOR_TABLE_SUFFIX,
    Extracts,
    RawStore,
    read_snapshot,
)
from millrace.sources.store import Store

# Table names in the raw store.
ROUTING_TABLE = "ROUT"
BURDEN_RATES_TABLE = "BR"


def rebuild_purchasing_store(
    raw: RawStore, lookups: Extracts, results: Store, quarantine: Store | None = None
) -> None:
    """Replace the entire ``results`` store with the three purchasing marts.

    ``raw`` has one price table per period, named by its period key, and an optional matching vendor table. ``lookups``
    supplies the exclusions and overrides. Readers see the previous store until all three marts are written.
    """
    frames, extra_exclusions, cost_overrides = lookups.open(
        "frames", "extra_exclusions", "cost_overrides"
    )
    extracts = Extracts(
        raw.spark,
        purchase_history=raw.read_periods(
            schemas.PERIOD_PRICES, schemas.PURCHASE_HISTORY
        ),
        vendor_history=raw.read_periods(
            schemas.PERIOD_VENDORS, schemas.VENDOR_HISTORY, VENDOR_TABLE_SUFFIX
        ),
        frames=frames,
        extra_exclusions=extra_exclusions,
        cost_overrides=cost_overrides,
    )
    with results.fresh() as staging_store:
        publish_marts(extracts, PURCHASING, staging_store, quarantine)


def update_labor_store(
    labor_snapshot: str | PathLike, raw: RawStore, results: Store
) -> None:
    """Overwrite the actual and planned hours marts in ``results``, leaving its other tables unchanged."""
    extracts = Extracts(
        raw.spark,
        labor=read_snapshot(raw.spark, labor_snapshot, schemas.LABOR),
        routing=raw.read(schemas.ROUTING, ROUTING_TABLE),
        burden_rates=raw.read(schemas.BURDEN_RATES, BURDEN_RATES_TABLE),
    )
    publish_marts(extracts, LABOR_HOURS, results)
