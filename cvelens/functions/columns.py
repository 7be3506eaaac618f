"""Column expressions shared by the jobs.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions compile into whole-stage code and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, functions as F

from cvelens.session import as_utc, utc_midnight

# Finding severities as the scanner writes them (case-sensitive).
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN")

# Base remediation priority per severity; anything else starts at 5.
SEVERITY_BASE_PRIORITY = {"CRITICAL": 40, "HIGH": 30, "MEDIUM": 20, "LOW": 10}

# Detail-view sort rank per severity; anything else ranks 5.
SEVERITY_RANK = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}

# Values of fixed_version that mean "no fix published".
NO_FIX_VALUES = ("", "N/A")

MICROS_PER_DAY = 86_400 * 1_000_000


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A timestamp literal for an instant given as datetime or ISO text (UTC)."""
    return F.lit(as_utc(value)).cast("timestamp")


def midnight_minus_days(as_of, days: int) -> Column:
    """Midnight (UTC) of ``as_of`` minus ``days`` days, as a timestamp literal."""
    return F.lit(utc_midnight(as_of) - dt.timedelta(days=days)).cast("timestamp")


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp (session-zone free)."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp as a DATE."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_day_start(ts) -> Column:
    """Midnight (UTC) of the day of a timestamp, as a TIMESTAMP."""
    return F.timestamp_seconds(utc_day_number(ts).cast("long") * F.lit(86_400))


def utc_iso(ts) -> Column:
    """ISO 8601 text of a timestamp in UTC (``...Z``), whatever the session time zone."""
    wall = F.to_utc_timestamp(col_of(ts), F.current_timezone())
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def whole_days_between(later, earlier) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later`` (floored)."""
    diff = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def fix_available(fixed_version="fixed_version") -> Column:
    """True when a fixed version is published: not NULL, '' or 'N/A'. Never NULL."""
    c = col_of(fixed_version)
    return F.coalesce(c.isNotNull() & ~c.isin(*NO_FIX_VALUES), F.lit(False))


def days_since_published(published="published_date", as_of=None) -> Column:
    """Calendar days from the UTC date of publication to the UTC date of ``as_of``."""
    as_of_day = int(utc_midnight(as_of).timestamp() // 86_400)
    return (F.lit(as_of_day) - utc_day_number(published)).cast("int")


def priority_score(severity="severity", cvss="cvss_score", epss="epss_score",
                   exploit="exploit_available", fixed_version="fixed_version") -> Column:
    """Remediation priority in [0, 100] as exact DECIMAL(7,4).

    Base by severity, plus 2.5 x CVSS and 20 x EPSS when present, plus 15 for a
    known exploit, minus 10 when no fix is available, clamped to 0-100.
    """
    sev = col_of(severity)
    base = F.lit(5)
    for name in reversed(list(SEVERITY_BASE_PRIORITY)):
        base = F.when(sev == name, F.lit(SEVERITY_BASE_PRIORITY[name])).otherwise(base)
    dec = "decimal(9,4)"
    score = (
        base.cast(dec)
        + F.coalesce(col_of(cvss).cast(dec) * F.lit(Decimal("2.5")), F.lit(0).cast(dec))
        + F.coalesce(col_of(epss).cast(dec) * F.lit(20), F.lit(0).cast(dec))
        + F.when(col_of(exploit), F.lit(15)).otherwise(F.lit(0)).cast(dec)
        - F.when(fix_available(fixed_version), F.lit(0)).otherwise(F.lit(10)).cast(dec)
    )
    clamped = F.least(F.greatest(score, F.lit(0).cast(dec)), F.lit(100).cast(dec))
    return clamped.cast("decimal(7,4)")


def severity_rank(severity="severity") -> Column:
    sev = col_of(severity)
    rank = F.lit(5)
    for name in reversed(list(SEVERITY_RANK)):
        rank = F.when(sev == name, F.lit(SEVERITY_RANK[name])).otherwise(rank)
    return rank.cast("int")


def risk_category(score) -> Column:
    """critical >= 80, high >= 60, medium >= 40, else low; NULL stays NULL."""
    s = col_of(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= 80, "critical").when(s >= 60, "high").when(s >= 40, "medium")
            .otherwise("low"))


def asff_severity_label(severity="severity") -> Column:
    """ASFF product severity: LOW 1, MEDIUM 4, HIGH 7, CRITICAL 9, anything else 0."""
    sev = col_of(severity)
    return (F.when(sev == "CRITICAL", 9).when(sev == "HIGH", 7).when(sev == "MEDIUM", 4)
            .when(sev == "LOW", 1).otherwise(0)).cast("int")


def round_half_up(c, scale: int, precision: int = 10) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as DECIMAL(precision, scale)."""
    return F.round(col_of(c), scale).cast(f"decimal({precision},{scale})")


def mean_in_cents(c) -> Column:
    """Mean of non-negative numbers with at most two decimals, rounded once, half up, to DECIMAL(10,2).

    The quotient of the exact sum and the count is taken in whole numbers, since
    Spark rounds a decimal average by itself before ``round`` sees it.
    """
    cents = (F.sum(col_of(c).cast("decimal(20,2)")) * 100).cast("bigint")
    twice = F.nullif(2 * F.count(col_of(c)), F.lit(0).cast("bigint"))
    raised = 2 * cents + F.count(col_of(c))
    return (((raised - F.pmod(raised, twice)) / twice).cast("decimal(20,0)") / 100).cast("decimal(10,2)")


def uuid_from(*cols) -> Column:
    """A deterministic UUID-shaped id from the md5 of the given values."""
    h = F.md5(F.concat_ws("␟", *[col_of(c).cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def id_from(*cols) -> Column:
    """A deterministic non-negative BIGINT id from the given values (sign bit masked)."""
    return F.xxhash64(*[col_of(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def split_image_ref(ref="image_ref") -> tuple[Column, Column]:
    """Split ``name[:tag]`` after the last '/', so a registry port stays in the name.

    Returns (image_name, image_tag); the tag defaults to 'latest'.
    """
    r = col_of(ref)
    last = F.substring_index(r, "/", -1)
    prefix_len = F.length(r) - F.length(last)
    colon = F.instr(last, ":")
    name = F.when(colon > 0, F.substring(r, F.lit(1), prefix_len + colon - 1)).otherwise(r)
    tag = F.when(colon > 0, F.substring(last, colon + 1, F.lit(1 << 30))).otherwise(F.lit("latest"))
    return name, tag
