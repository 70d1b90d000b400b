"""Experiment input tables and the cleaning steps shared by all analyses."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.fanout import repeat_rows
from metricmill.operators.joins import join_lookup
from metricmill.operators.reshape import union_with_tag
from metricmill.sources.schemas import TRANSACTIONS
from metricmill.sources.scratch import materialize
from metricmill.sources.tables import read_table

FIRST_CONTROL, SECOND_CONTROL, TREATMENT = ARMS = ("A1", "A2", "B")
POOLED_CONTROL_ARM = "AA"
# Users above this total revenue (in cents) are excluded because they would dominate the means.
OUTLIER_REVENUE_THRESHOLD = 200_000
# Profile columns in which a missing value means zero.
ZERO_FILL_COLUMNS = ("coins", "was_premium", "is_premium")
# The subscription price was raised, and buyers may spend less on coins as a result.
SUBSCRIPTION, COINS = "premium_no_trial", "coins"
TESTED_REGIONS = ("NA", "EU")
OTHER_REGION = "other"


def union_arms(reader: Callable[[str], DataFrame], prefix: str) -> DataFrame:
    """Union the tables ``<prefix>_a1``, ``<prefix>_a2`` and ``<prefix>_b``, tagged by ``arm``."""
    return union_with_tag(
        {arm: reader(f"{prefix}_{arm.lower()}") for arm in ARMS}, "arm"
    )


def pooled_arm() -> Column:
    """Return the arm label, mapping both controls to the pooled control arm."""
    return F.when(F.col("arm") == TREATMENT, TREATMENT).otherwise(POOLED_CONTROL_ARM)


def is_complete() -> Column:
    """Return a predicate matching transactions with no null fields."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in TRANSACTIONS.names))


def is_in_test_scope() -> Column:
    """Return a predicate matching payments for a tested product in a tested region."""
    return F.col("product_type").isin(SUBSCRIPTION, COINS) & F.col("region").isin(
        *TESTED_REGIONS
    )


def fill_missing_with_zero(users: DataFrame) -> DataFrame:
    """Replace null or NaN coin balances and premium flags with 0."""
    return users.fillna(0, list(ZERO_FILL_COLUMNS))


@dataclass(frozen=True)
class Experiment:
    """Raw profiles and transactions for all arms, plus the country-to-region lookup table.

    Rows are not deduplicated. A uid may have several profile rows, within or across arms, in
    which case its transactions count once per profile row, as they would after a plain join.
    """

    users: DataFrame
    transactions: DataFrame
    regions: DataFrame
    outlier_revenue: int = OUTLIER_REVENUE_THRESHOLD

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Experiment":
        def load_table(name: str) -> DataFrame:
            return read_table(spark, data_dir, name)

        return cls(
            union_arms(load_table, "users"),
            union_arms(load_table, "transactions"),
            load_table("country_regions"),
        )

    def extreme_profiles(self) -> DataFrame:
        return self.users.filter(F.col("total_revenue") > self.outlier_revenue)

    def complete_transactions(self) -> DataFrame:
        return self.transactions.filter(is_complete())

    @cached_property
    def outliers(self) -> DataFrame:
        """Outlier users across all arms, each with their maximum ``total_revenue``."""
        max_revenue = F.max("total_revenue").alias("total_revenue")
        return materialize(self.extreme_profiles().groupBy("uid").agg(max_revenue))

    def without_outliers(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self.outliers, ["uid"], "left_anti").select(df.columns)

    @cached_property
    def _stored_regions(self) -> DataFrame:
        return materialize(self.regions)

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add ``region`` by country lookup, defaulting to ``other`` for unmatched countries."""
        region = F.coalesce("region", F.lit(OTHER_REGION)).alias("region")
        return join_lookup(df, self._stored_regions, ["country"], "left").select(
            *df.columns, region
        )

    def clean_users(self) -> DataFrame:
        """Return non-outlier profiles with missing coin balances and premium flags set to 0."""
        return fill_missing_with_zero(self.without_outliers(self.users))

    def payers(self) -> DataFrame:
        """Return profiles with positive total revenue, excluding outliers."""
        paying_users = self.users.filter(F.col("total_revenue") > 0)
        return self.without_outliers(
            paying_users.select("arm", "uid", "country", "total_revenue")
        )

    def payments_among(self, transactions: DataFrame) -> DataFrame:
        """Filter to valid payments: complete transactions from non-outlier users."""
        return self.without_outliers(transactions.filter(is_complete()))

    def payments(self) -> DataFrame:
        return self.payments_among(self.transactions)

    def with_premium_flag(self, payments: DataFrame) -> DataFrame:
        """Add ``is_premium``, repeating each payment once per matching profile row.

        Unmatched payments appear once with a null flag. Profiles are counted per uid and flag
        before the join and rows are replicated after it, to avoid skew from heavily repeated uids.
        """
        premium_flag = F.zeroifnull("is_premium").alias("is_premium")
        profile_counts = materialize(
            self.users.groupBy("uid", premium_flag).agg(F.count("*").alias("profiles"))
        )
        max_copies = profile_counts.agg(F.max("profiles")).first()[0] or 1
        joined = join_lookup(payments, profile_counts, ["uid"], "left")
        replicated = repeat_rows(
            joined, F.coalesce("profiles", F.lit(1)), "copy", at_most=max_copies
        )
        return replicated.select(*payments.columns, "is_premium")

    def clean_transactions(self) -> DataFrame:
        """Return valid payments enriched with the buyer's premium flag and the region."""
        return self.with_region(self.with_premium_flag(self.payments()))

    def buyer_revenue(self, *, premium_only: bool = False) -> DataFrame:
        """Aggregate both revenue metrics per buyer, arm and tested region.

        ``subscription`` covers all users' subscriptions, or only current premium users' if
        ``premium_only`` is set. ``subscription_coins`` adds coin revenue and always covers only
        current premium users. A metric is null if it has no qualifying rows.

        Equivalent to summing :meth:`clean_transactions`, but pre-aggregates both tables per buyer
        and multiplies by the profile count instead of replicating rows.
        """
        product = F.col("product_type")
        revenue = F.col("revenue")
        purchases = (
            self.with_region(self.complete_transactions())
            .filter(is_in_test_scope())
            .groupBy("uid", "arm", "region")
            .agg(
                F.sum(F.when(product == SUBSCRIPTION, revenue)).alias("subscriptions"),
                F.sum(revenue).alias("both_products"),
            )
        )
        profile_stats = self.users.groupBy("uid").agg(
            F.count("*").alias("profiles"),
            F.count_if(F.col("is_premium") == 1).alias("premium_profiles"),
            (F.max("total_revenue") > self.outlier_revenue).alias("is_outlier"),
        )
        weight = F.coalesce("profiles", F.lit(1))
        premium_weight = F.nullifzero("premium_profiles")
        metrics = {
            "subscription": F.col("subscriptions")
            * (premium_weight if premium_only else weight),
            "subscription_coins": F.col("both_products") * premium_weight,
        }
        return (
            purchases.join(profile_stats, "uid", "left")
            .filter(~F.col("is_outlier").eqNullSafe(True))
            .withColumns(metrics)
            .select("uid", "arm", "region", *metrics)
        )


def select_revenue_units(buyer_revenue: DataFrame, metric: str) -> DataFrame:
    """Select one :meth:`Experiment.buyer_revenue` metric as ``revenue``, dropping nulls."""
    return buyer_revenue.select(
        "uid", "arm", "region", F.col(metric).alias("revenue")
    ).dropna()
