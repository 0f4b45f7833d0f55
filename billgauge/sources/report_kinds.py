"""Schemas for the two kinds of billing report: allocation and usage."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ReportKind:
    """A report schema that maps table columns to CSV headers and lists the numeric columns."""

    name: str
    headers: Mapping[str, str]
    numeric: tuple[str, ...]


ALLOCATION = ReportKind(
    name="allocation",
    # Header names of a cluster cost allocation report.
    headers={
        "window_start": "start",
        "window_end": "end",
        "alloc_name": "name",
        "operation": "operation",
        "alloc_type": "type",
        "cpu_efficiency": "cpuEfficiency",
        "cpu_cost": "cpuCost",
        "ram_efficiency": "ramEfficiency",
        "ram_cost": "ramCost",
        "network_cost": "networkCost",
        "load_balancer_cost": "loadBalancerCost",
        "pv_cost": "pvCost",
    },
    numeric=(
        "cpu_efficiency",
        "cpu_cost",
        "ram_efficiency",
        "ram_cost",
        "network_cost",
        "load_balancer_cost",
        "pv_cost",
    ),
)

USAGE = ReportKind(
    name="usage",
    # Header names of a cloud provider's cost and usage report.
    headers={
        "bill_start": "bill/BillingPeriodStartDate",
        "bill_end": "bill/BillingPeriodEndDate",
        "product_name": "product/ProductName",
        "operation": "lineItem/Operation",
        "item_type": "lineItem/LineItemType",
        "usage_type": "lineItem/UsageType",
        "pricing_unit": "pricing/unit",
        "usage_amount": "lineItem/UsageAmount",
        "unblended_cost": "lineItem/UnblendedCost",
        "currency_code": "lineItem/CurrencyCode",
    },
    numeric=("usage_amount", "unblended_cost"),
)

KINDS = {kind.name: kind for kind in (ALLOCATION, USAGE)}


def detect_report_kind(header: Iterable[str]) -> ReportKind | None:
    """Return the report kind that matches the most header names, or ``None`` on a tie."""
    names = set(header)
    margin = len(names & {*ALLOCATION.headers.values()}) - len(
        names & {*USAGE.headers.values()}
    )
    if margin == 0:
        return None
    return ALLOCATION if margin > 0 else USAGE


class MissingColumnsError(ValueError):
    """Raised when a report is missing required columns."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Fail fast with a :class:`MissingColumnsError` listing all missing columns, if any."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"the report lacks the columns {', '.join(missing_columns)}"
        )
