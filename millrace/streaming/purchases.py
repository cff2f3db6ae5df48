"""Streaming jobs for purchases: price spike alerts and vendor enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.fiscal import is_period_key
from millrace.functions.numeric import decimal_sort_key
from millrace.functions.text import normalize_amount, parse_currency
from millrace.operators.aggregates import keep_first, keep_last
from millrace.operators.columns import union_all, with_columns_evaluated_once
from millrace.operators.filters import filter_assigned, filter_not_null
from millrace.operators.ordered import previous, scan_groups
from millrace.operators.skew import find_hot_keys, salted_join
from millrace.scratch import save
from millrace.sources.store import Store, partition_by_id_range
from millrace.streaming.sinks import start_batch_sink, union_with_stored_rows

PRICE_SPIKES = "price_spikes"
LAST_PRICES = "last_prices"
PRICES_WITH_VENDORS = "prices_with_vendors"
FIRST_VENDORS = "first_vendors"

_PURCHASE_KEY = ["period_key", "material"]
_PERIOD_PARTITION_EXPR = "int(period_key)"


def alert_on_price_spikes(
    purchase_history: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append an alert for each price that is at least ten times the material's previous price.

    Amounts are compared as decimal strings, since in floating point $0.70 is less than ten times $0.07.
    Batches must arrive in ``row_seq`` order.
    """
    spikes_table = store.table(PRICE_SPIKES)
    last_prices_table = store.table(LAST_PRICES)

    def write_batch(batch: DataFrame, label: str) -> None:
        combined = union_with_stored_rows(batch, last_prices_table, ["material"], label)
        hot_keys = find_hot_keys(batch, ["material"])
        with_previous = scan_groups(
            combined,
            ["material"],
            ["is_new", "row_seq"],
            hot_keys,
            before=previous("amount"),
        )
        spikes = filter_not_null(with_previous, "before").filter(
            decimal_sort_key("amount") >= decimal_sort_key("before", times_ten_to=1)
        )
        price_columns = col("amount").cast("double").alias("price"), col("before").cast(
            "double"
        ).alias("previous_price")
        latest_prices = keep_last(batch, ["material"], ["row_seq"])
        last_prices_table.merge(
            latest_prices,
            ["material"],
            label,
            partition_by=partition_by_id_range("material"),
        )
        spikes_table.append(
            spikes.select("row_seq", *_PURCHASE_KEY, *price_columns), label
        )

    amounts = with_columns_evaluated_once(
        _filter_valid_purchases(purchase_history), amount=normalize_amount("price_text")
    ).drop("price_text")
    return start_batch_sink(
        amounts.filter(col("amount").cast("double") > 0),
        store,
        PRICE_SPIKES,
        write_batch,
        interval,
    )


def match_prices_with_vendors(
    purchase_history: DataFrame,
    vendor_history: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each price to the first-listed vendor for its material and period, regardless of arrival order.

    A price is written immediately, with a null vendor if necessary, and updated when a vendor with a lower
    ``row_seq`` arrives. A stream-stream join cannot retract rows that it has already emitted.
    """
    output_table = store.table(PRICES_WITH_VENDORS)
    first_vendors_table = store.table(FIRST_VENDORS)
    prices = _filter_valid_purchases(purchase_history).select(
        "row_seq", *_PURCHASE_KEY, parse_currency("price_text").alias("price")
    )
    vendors = _filter_valid_purchases(vendor_history).select(
        *_PURCHASE_KEY, "vendor", col("row_seq").alias("vendor_row_seq")
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        known_vendors = filter_not_null(
            union_with_stored_rows(batch, first_vendors_table, _PURCHASE_KEY, label),
            "vendor_row_seq",
        )
        first_vendors = save(
            keep_first(
                known_vendors.select(*vendors.columns, "is_new"),
                _PURCHASE_KEY,
                ["vendor_row_seq"],
            )
        )
        vendor_updates = first_vendors.filter("is_new").drop("is_new")
        pending_prices = filter_not_null(batch, "row_seq").select(*prices.columns)
        if output_table.exists():
            pending_prices = pending_prices.unionByName(
                output_table.read(
                    matching=vendor_updates.select(*_PURCHASE_KEY)
                ).select(*prices.columns)
            )
        enriched = salted_join(
            save(pending_prices), first_vendors, _PURCHASE_KEY, "left"
        ).select(*prices.columns, "vendor", "vendor_row_seq")
        first_vendors_table.merge(
            vendor_updates, _PURCHASE_KEY, label, partition_by=_PERIOD_PARTITION_EXPR
        )
        output_table.merge(
            enriched,
            ["row_seq", *_PURCHASE_KEY],
            label,
            partition_by=_PERIOD_PARTITION_EXPR,
        )

    return start_batch_sink(
        union_all([prices, vendors]), store, PRICES_WITH_VENDORS, write_batch, interval
    )


def _filter_valid_purchases(history: DataFrame) -> DataFrame:
    return filter_assigned(history, "material").filter(is_period_key())
