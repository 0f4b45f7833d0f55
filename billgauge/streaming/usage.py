"""Streaming jobs for usage line items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billgauge.functions.hashes import row_hash
from billgauge.functions.numbers import EXACT_NUMBER_TYPE, number, exact_sum_as_double
from billgauge.functions.times import utc_hour, week_number
from billgauge.operators.costs import (
    filter_positive_charges,
    aggregate_exact_daily_charges,
)
from billgauge.operators.joins import matching, without
from billgauge.sinks.tables import Table
from billgauge.streaming.job import InputHistory, StreamJob

SPEND_THRESHOLDS = (100, 1_000, 10_000)

_FIRST_UNDATED_WEEK, _UNDATED_WEEKS = 10**9, 1024


class HourlyCost(StreamJob):
    """Aggregate charges by usage hour, product and currency, with one state row per group."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.hours = Table(
            spark,
            f"{path}/hours",
            "hour_start timestamp, product_name string, currency_code string, "
            "cost double, line_count long, max_line_cost double",
            ["hour_start", "product_name", "currency_code"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_positive_charges(stream_df.dropna(subset="usage_start"))
            .withColumn("hour_start", utc_hour(F.col("usage_start")))
            .groupBy(*self.hours.key)
            .agg(
                exact_sum_as_double("exact_cost").alias("cost"),
                F.count("*").alias("line_count"),
                F.max("cost").alias("max_line_cost"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class SpendAlerts(StreamJob):
    """Track the day on which an account's month-to-date charges reached each threshold.

    The state holds daily totals, and each batch re-evaluates only the months it affects. Charges
    only increase, so an alert may move to an earlier day but is never retracted.
    """

    _MONTH = ["account_id", "currency_code", "usage_month"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Sequence[int] = SPEND_THRESHOLDS,
    ):
        super().__init__(spark, path)
        self.thresholds = list(thresholds)
        month_schema = "account_id long, currency_code string, usage_month date"
        self.days = Table(
            spark,
            f"{path}/days",
            f"{month_schema}, day date, exact_cost {EXACT_NUMBER_TYPE}",
            [*self._MONTH, "day"],
        )
        self.alerts = Table(
            spark,
            f"{path}/alerts",
            f"{month_schema}, threshold int, crossed_on date, cost_to_date double",
            [*self._MONTH, "threshold"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        group_keys = ["account_id", "currency_code"]
        daily_df = aggregate_exact_daily_charges(
            stream_df.dropna(subset=group_keys), group_keys
        )
        return daily_df.withColumn("usage_month", F.trunc("day", "month"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = self.days.rows_of(self.days.write(batch_df, batch_id))
        running_total = exact_sum_as_double(
            "exact_cost", over=Window.partitionBy(*self._MONTH).orderBy("day")
        )
        existing_df = matching(self.days.read(before=batch_id), updates_df, self._MONTH)
        alerts_df = (
            updates_df.unionByName(without(existing_df, updates_df, self.days.key))
            .withColumn("to_date", running_total)
            .withColumn("threshold", F.explode(F.lit(self.thresholds)))
            .filter(F.col("to_date") >= F.col("threshold"))
            .groupBy(*self.alerts.key)
            .agg(
                F.min("day").alias("crossed_on"), F.min("to_date").alias("cost_to_date")
            )
        )
        self.alerts.write(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class RepeatedLines(StreamJob):
    """Find groups of duplicate line items, ignoring ``line_id`` and ``report_file``.

    A duplicate can arrive at any time, so a 128-bit fingerprint of every line is retained. Across
    a trillion lines, the probability of a hash collision is below one in 10^14. Duplicates share a
    usage time, so only that week's partition is searched. Lines without a usage time go to a
    synthetic week partition derived from their billing month.
    """

    _FINGERPRINT = ["first_hash", "second_hash"]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        line_schema = "first_hash long, second_hash long, resource_id string"
        self.seen = InputHistory(
            spark,
            f"{path}/seen",
            f"{line_schema}, line_id long, report_file string, cost double",
            self._FINGERPRINT,
        )
        self.groups = Table(
            spark,
            f"{path}/groups",
            f"first_line_id long, {line_schema}, copies long, reports long, excess_cost double",
            self._FINGERPRINT,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        columns = [
            F.col(name)
            for name in stream_df.columns
            if name not in ("line_id", "report_file")
        ]
        hashes = {name: row_hash(columns, seed=name) for name in self._FINGERPRINT}
        fallback_week = _FIRST_UNDATED_WEEK + F.pmod(
            F.xxhash64("bill_start"), F.lit(_UNDATED_WEEKS)
        )
        week = F.coalesce(week_number(F.col("usage_start")), fallback_week)
        hashed_df = stream_df.withColumns(
            hashes | {"cost": number(F.col("unblended_cost")), "week": week}
        )
        return hashed_df.select(*self.seen.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        num_copies = F.col("copies")
        duplicates_df = (
            self.seen.extend(batch_df, batch_id)
            .groupBy(*self._FINGERPRINT, "resource_id", "cost")
            .agg(
                F.min("line_id").alias("first_line_id"),
                F.count("*").alias("copies"),
                # The set is small (one file per billing period); countDistinct would shuffle twice.
                F.size(F.collect_set("report_file")).alias("reports"),
            )
            .filter(num_copies > 1)
            .withColumn("excess_cost", (num_copies - 1) * F.col("cost"))
        )
        self.groups.write(duplicates_df, batch_id)

    def result(self) -> DataFrame:
        return self.groups.read().drop(*self._FINGERPRINT)
