"""Derived station attributes used by reports and dashboards. In every ordered rule the first
match wins and a NULL condition does not match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAJOR_CITIES = ("Budapest", "Debrecen", "Szeged", "Miskolc", "Pécs")

# Opening-hours markers of round-the-clock access in lower-cased access comments.
ALWAYS_OPEN_MARKERS = ("24/7", "éjjel-nappal", "0-24", "0 - 24h", "0-24h")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def pricing_model(ac_price: Column, minute_price: Column, is_free: Column) -> Column:
    has_ac, has_min = ac_price.isNotNull(), minute_price.isNotNull()
    return (
        F.when(has_ac & ~has_min, "Per kWh Only")
        .when(has_min & ~has_ac, "Per Minute Only")
        .when(has_ac & has_min, "Hybrid Pricing")
        .when(_true(is_free), "Free")
        .otherwise("Unknown/Other")
    )


def location_type(city: Column) -> Column:
    return (
        F.when(city.isin(*MAJOR_CITIES), "Major City")
        .when(_true(city.rlike("^[A-Z]")), "Town/City")
        .otherwise("Rural/Other")
    )


def payment_method(is_pay_at_location: Column, is_membership_required: Column) -> Column:
    return (
        F.when(_true(is_pay_at_location), "Pay at Location")
        .when(_true(is_membership_required), "Membership Required")
        .otherwise("Unknown")
    )


def accessibility_score(is_free: Column, is_membership_required: Column, is_pay_at_location: Column) -> Column:
    return (
        F.when(_true(is_free), 5)
        .when(_true(is_membership_required == F.lit(False)), 4)
        .when(_true(is_pay_at_location), 3)
        .otherwise(2)
        .cast("int")
    )


def availability(access_comments: Column) -> Column:
    lowered = F.lower(access_comments)
    always = F.lit(False)
    for marker in ALWAYS_OPEN_MARKERS:
        always = always | _true(F.contains(lowered, F.lit(marker)))
    return (
        F.when(always, "24/7 Available")
        .when(access_comments.isNull() | (access_comments == F.lit("")), "Unknown")
        .otherwise("Time Restricted")
    )


def has_pricing(price: Column) -> Column:
    return F.when(price.isNotNull(), "Yes").otherwise("No")


def price_category(is_free: Column, is_paid_unspecified: Column) -> Column:
    return (
        F.when(_true(is_free), "Free")
        .when(_true(is_paid_unspecified), "Paid (Unspecified)")
        .otherwise("Paid (Specified)")
    )


def status_label(is_operational: Column) -> Column:
    return F.when(is_operational, "Operational").when(~is_operational, "Non-Operational")


def data_issue(is_free, ac_price, is_operational, num_points, last_verified, created) -> Column:
    """First data problem of a stored station, NULL when none."""
    return (
        F.when(_true(~is_free) & ac_price.isNull(), "Missing price")
        .when(is_operational.isNull(), "Missing operational status")
        .when(num_points.isNull(), "Missing charging points count")
        .when(_true(last_verified < created), "Verification before creation")
    )
