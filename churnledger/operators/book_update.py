"""Apply all five feeds to the book (the core tables), each step building on the previous ones."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.operators import (
    amendments,
    branch_files,
    cancellations,
    installations,
    orders,
)
from churnledger.operators.pricing import PriceList, price_subscriptions, price_upsells
from churnledger.operators.series import union_by_name
from churnledger.operators.skew import shuffled_if_large
from churnledger.sources.schemas import CORE_SCHEMAS, FEED_SCHEMAS
from churnledger.sources.workspace import materialize


class BookUpdate:
    """Builder for the next version of the core `tables`, which must already be deduplicated.

    Each step expects deduplicated feed rows that no earlier update has processed. `last_changes`
    holds each subscription's latest change, so that stale late-arriving changes can be ignored.
    """

    def __init__(self, tables: Mapping[str, DataFrame], last_changes: DataFrame):
        self.tables = dict(tables)
        self.last_changes = last_changes
        self._refusals: list[DataFrame] = []

    def onboard(self, signups: DataFrame, prices: PriceList) -> None:
        """Insert a customer, subscription and installation (if its ID is unused) per valid signup."""
        priced_signups = price_subscriptions(signups, prices)
        customers = self.tables["customers"]
        subscriptions = self.tables["subscriptions"]
        validated = orders.validate_signups(priced_signups, customers, subscriptions)
        accepted = self._accept("signups", materialize(validated), "opened")
        ids = F.explode(F.array("installation_id", "customer_id")).alias("customer_id")
        used_ids = self.tables["installations"].select(ids)
        unscheduled = accepted.join(used_ids, "customer_id", "left_anti")
        new_installations = installations.schedule_installations(unscheduled)
        self._add("customers", accepted)
        self._add("subscriptions", orders.create_subscriptions(accepted))
        self._add(
            "installations",
            new_installations.withColumn("installation_id", F.col("customer_id")),
        )

    def book_addons(self, addon_orders: DataFrame, prices: PriceList) -> None:
        """Insert valid add-on orders from existing customers as upsells with new IDs."""
        upsells = self.tables["upsells"]
        priced_orders = price_upsells(addon_orders, prices)
        existing_upsells = upsells.withColumn("order_id", F.lit(None).cast("long"))
        validated = orders.validate_addon_orders(
            priced_orders, self.tables["customers"], existing_upsells
        )
        accepted = self._accept("addon_orders", materialize(validated), "booked")
        max_id = upsells.agg(F.max("upsell_id")).first()[0] or 0
        self._add("upsells", orders.to_upsells(accepted, max_id))

    def cancel(self, requests: DataFrame, window_end: date) -> None:
        """Apply valid cancellation requests to the subscriptions table."""
        subscriptions = self.tables["subscriptions"]
        customers = self.tables["customers"]
        updated = cancellations.apply_requests(
            subscriptions, customers, requests, window_end
        )
        updated = materialize(updated)
        # Amendments can give a customer several subscriptions; aggregate to one outcome per request.
        outcomes = updated.groupBy("customer_id").agg(
            *(
                F.max(name).alias(name)
                for name in ("subscription_id", "cancellation_date", "request_id")
            )
        )
        self._refuse(
            "cancellation_requests",
            cancellations.get_rejected_requests(requests, outcomes),
        )
        self.tables["subscriptions"] = updated.drop("request_id")

    def amend(self, changes: DataFrame) -> None:
        """Upsert or delete each subscription according to its latest change."""
        newer_changes = materialize(
            amendments.get_newer_changes(changes, self.last_changes).drop("replaces")
        )
        unchanged = self.last_changes.join(
            newer_changes, "subscription_id", "left_anti"
        )
        self.last_changes = newer_changes.unionByName(unchanged)
        self._remove("subscriptions", newer_changes)
        self._add("subscriptions", newer_changes.where(~F.col("is_delete")))

    def correct_payments(self, validated_lines: DataFrame) -> None:
        """Upsert each payment using its latest valid line from `validate_payment_lines`."""
        accepted = self._accept("csv_lines", validated_lines, "loaded")
        audit_defaults = {"line_id": F.lit(None).cast("long"), "action": F.lit("kept")}
        ledger = self.tables["payments"].withColumns(audit_defaults)
        corrections = materialize(
            branch_files.get_payment_corrections(accepted, ledger)
        )
        self._remove("payments", corrections)
        self._add("payments", corrections)

    def refusals(self) -> DataFrame:
        """Return the `feed`, `record_id`, `reason` and full JSON `record` of each rejected row."""
        return union_by_name(self._refusals)

    def _add(self, table: str, df: DataFrame) -> None:
        self.tables[table] = self.tables[table].unionByName(df.to(CORE_SCHEMAS[table]))

    def _remove(self, table: str, df: DataFrame) -> None:
        ids = shuffled_if_large(df.select(CORE_SCHEMAS[table].names[0]))
        self.tables[table] = self.tables[table].join(ids, ids.columns, "left_anti")

    def _accept(
        self, feed: str, validated: DataFrame, accepted_outcome: str
    ) -> DataFrame:
        is_accepted = F.col("outcome") == accepted_outcome
        self._refuse(
            feed, validated.where(~is_accepted).withColumnRenamed("outcome", "reason")
        )
        return validated.where(is_accepted)

    def _refuse(self, feed: str, df: DataFrame) -> None:
        columns = FEED_SCHEMAS[feed].names
        rejected = df.select(
            F.lit(feed), columns[0], "reason", F.to_json(F.struct(*columns))
        )
        self._refusals.append(rejected.toDF("feed", "record_id", "reason", "record"))
