"""Base views of the marketplace data used by the reports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS, LOAD_TIMESTAMP, Feed
from staylake.functions.rentals import CONFIRMED, has_status
from staylake.operators.joins import lookup
from staylake.operators.merge import union_with_label
from staylake.operators.skew import repartition_unless_skewed
from staylake.operators.timeline import Timeline
from staylake.plans import models
from staylake.session import run_concurrently

HOST_STATUS_COLUMNS = ("is_superhost", "response_rate")


@dataclass(frozen=True)
class MarketplaceViews:
    """Current-state and version history views over all ingested records, e.g. from raw or bronze tables."""

    deliveries: Mapping[Feed, DataFrame]

    def per_feed(self, audit: Callable[[Feed, DataFrame], DataFrame]) -> DataFrame:
        """Run `audit` on every feed and union the results, labelled with each feed's raw `table_name`."""
        jobs = {
            feed.raw_name: partial(audit, feed, df)
            for feed, df in self.deliveries.items()
        }
        results = run_concurrently(
            self.deliveries[BOOKINGS].sparkSession, jobs.values()
        )
        return union_with_label("table_name", dict(zip(jobs, results, strict=True)))

    def current(self, feed: Feed, *attributes: str) -> DataFrame:
        """Return the latest version per key, limited to the key, load timestamp and `attributes` if any are given."""
        return models.current(feed, self.deliveries[feed], *attributes)

    def versions(self, feed: Feed, *attributes: str) -> DataFrame:
        """Return one row per key and load, with the same columns as `current`, ready for per-key windows."""
        return models.versions(
            feed,
            repartition_unless_skewed(self.deliveries[feed], feed.key),
            *attributes
        )

    def timeline(self, feed: Feed) -> Timeline:
        """Build the `Timeline` for traversing the feed's `versions` in load order."""
        return Timeline.of(self.deliveries[feed], feed.key, LOAD_TIMESTAMP)

    def confirmed_bookings(self) -> DataFrame:
        """Return the bookings whose latest version is confirmed."""
        return self.current(BOOKINGS).where(has_status(CONFIRMED))

    def with_host(self, listings: DataFrame) -> DataFrame:
        """Add a `host` struct with the current host's ID and `HOST_STATUS_COLUMNS`, or null for an unknown host."""
        hosts = self.current(HOSTS).select(
            "host_id", F.struct("host_id", *HOST_STATUS_COLUMNS).alias("host")
        )
        return lookup(listings, hosts, "host_id", keys_like=self.deliveries[LISTINGS])

    def known_hosts(self) -> DataFrame:
        """Return the distinct non-null `host_id` values across all loads."""
        return self.deliveries[HOSTS].select("host_id").dropna().distinct()

    def with_listing(self, bookings: DataFrame, listings: DataFrame) -> DataFrame:
        """Left-join rows at booking grain to listings. Skewed join keys are detected from the raw bookings."""
        return lookup(
            bookings, listings, "listing_id", keys_like=self.deliveries[BOOKINGS]
        )

    def with_country(self, bookings: DataFrame) -> DataFrame:
        """Add the country of each booking's current listing, or null if no listing matches."""
        return self.with_listing(
            bookings, self.current(LISTINGS, "country").drop(LOAD_TIMESTAMP)
        )
