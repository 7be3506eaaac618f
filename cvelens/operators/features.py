"""Per-scan model features: severity mix, diversity, CVSS/EPSS statistics, trends.

Finding statistics are one ``groupBy(scan_id)`` with partial aggregation.
Distinct counts use ``collect_set`` sizes, whose state per scan is bounded by
the scan's own report, instead of the row-multiplying ``Expand`` that several
``count(DISTINCT)`` would plan.

Trend features compare a scan with the 10 newest earlier scans of its image and
tag within 30 days.  A window over (image, tag) alone would send the whole
history of a hot image to one task, so the window is partitioned by
(image, tag, hour): each hour also receives, as read-only context, the 10 scans
just before it, found with a small window over each hour's 10 newest scans.
Every candidate of a scan then sits in its partition, the result is exact, and
a hot image is split into one task per hour of its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cvelens.functions.buckets import HOT_BUCKET_ROWS, with_time_buckets
from cvelens.functions.columns import whole_days_between

HISTORY_DAYS = 30
HISTORY_SIZE = 10

# The 17 features kept as typed columns, with their stored decimal types.
STORED_FEATURES: dict[str, str] = {
    "vuln_per_package": "decimal(10,4)",
    "critical_ratio": "decimal(5,4)",
    "high_ratio": "decimal(5,4)",
    "medium_ratio": "decimal(5,4)",
    "low_ratio": "decimal(5,4)",
    "vuln_growth_rate": "decimal(10,4)",
    "new_critical_count": "int",
    "severity_trend_score": "decimal(10,4)",
    "unique_packages": "int",
    "packages_with_vulns": "int",
    "avg_cvss_score": "decimal(3,1)",
    "max_cvss_score": "decimal(3,1)",
    "exploitable_count": "int",
    "avg_epss_score": "decimal(5,4)",
    "high_epss_count": "int",
    "days_since_last_scan": "int",
    "scan_frequency": "decimal(10,4)",
}

# All 30 features in output order (after scan_id).
FEATURE_COLUMNS: dict[str, str] = {
    "total_vulnerabilities": "int", "critical_count": "int", "high_count": "int",
    "medium_count": "int", "low_count": "int",
    "critical_ratio": "double", "high_ratio": "double", "medium_ratio": "double", "low_ratio": "double",
    "unique_packages": "int", "packages_with_vulns": "int", "vuln_per_package": "double",
    "avg_cvss_score": "double", "max_cvss_score": "double", "std_cvss_score": "double",
    "median_cvss_score": "double", "exploitable_count": "int", "exploit_ratio": "double",
    "avg_epss_score": "double", "max_epss_score": "double", "high_epss_count": "int",
    "severity_entropy": "double", "unique_cves": "int", "cves_per_package": "double",
    "high_risk_package_ratio": "double", "days_since_last_scan": "int", "scan_frequency": "double",
    "vuln_growth_rate": "double", "new_critical_count": "int", "severity_trend_score": "double",
}

# Inputs of the anomaly detector, in model order.
ANOMALY_INPUTS = ["vuln_per_package", "critical_ratio", "high_ratio", "vuln_growth_rate",
                  "new_critical_count", "severity_trend_score", "avg_cvss_score", "max_cvss_score",
                  "exploitable_count", "avg_epss_score", "high_epss_count"]

# Inputs of the risk classifier, in model order.
RISK_INPUTS = ["total_vulnerabilities", "critical_count", "high_count", "vuln_per_package",
               "critical_ratio", "high_ratio", "avg_cvss_score", "max_cvss_score",
               "exploitable_count", "avg_epss_score", "high_epss_count", "vuln_growth_rate"]


def finding_aggregates(findings: DataFrame) -> DataFrame:
    """Per scan: row counts, distinct packages/advisories, CVSS and EPSS statistics."""
    severe = F.col("severity").isin("CRITICAL", "HIGH")
    return (findings.filter(F.col("scan_id").isNotNull())
            .groupBy("scan_id")
            .agg(F.count(F.lit(1)).alias("finding_rows"),
                 F.size(F.collect_set("package_name")).alias("n_packages"),
                 F.size(F.collect_set("cve_id")).alias("n_cves"),
                 F.size(F.collect_set(F.when(severe, F.col("package_name")))).alias("n_severe_packages"),
                 F.avg(F.col("cvss_score").cast("decimal(20,10)")).alias("cvss_avg_dec"),
                 F.max("cvss_score").alias("cvss_max_dec"),
                 F.stddev_pop(F.col("cvss_score").cast("double")).alias("cvss_std"),
                 F.median("cvss_score").alias("cvss_median"),
                 F.count_if(F.coalesce(F.col("exploit_available"), F.lit(False))).alias("n_exploitable"),
                 F.avg(F.col("epss_score").cast("decimal(20,10)")).alias("epss_avg_dec"),
                 F.max("epss_score").alias("epss_max_dec"),
                 F.count_if(F.col("epss_score") > F.lit(0.5)).alias("n_high_epss")))


def _history_struct() -> Column:
    return F.struct(F.col("scan_timestamp").alias("ts"), F.col("id").alias("id"),
                    F.col("scan_id").alias("scan_id"), F.col("h_total").alias("total"),
                    F.col("h_critical").alias("critical"))


def scan_histories(scans: DataFrame, days: int = HISTORY_DAYS, size: int = HISTORY_SIZE,
                   bucket_hours: int = 1, hot_rows: int = HOT_BUCKET_ROWS) -> DataFrame:
    """Header rows with ``history``: earlier scans of the same image and tag.

    ``history`` holds up to ``size`` scans with ``t - days < ts < t``, newest
    first (ties: larger id first), as structs (ts, id, scan_id, total,
    critical).  Scans at the same instant share one history, so they are never
    each other's predecessor; it is computed once per instant from that
    instant's ``size`` newest scans and joined back to all of them.  A NULL
    time gives an empty history.

    The window runs per (image, tag, ``bucket_hours`` bucket).  A bucket only
    needs, as context, the ``size`` scans just before it: they are the rows
    preceding the bucket's oldest "tail" row in the per-series list of bucket
    tails (each bucket's ``size`` newest scans), found by one small window over
    those tails.  A hot image is thereby split into one task per bucket and
    each bucket receives at most ``size`` extra rows; a bucket with more than
    ``hot_rows`` scans is cut into one-second pieces (``with_time_buckets``).
    """
    base = scans.select("id", "scan_id", "scan_timestamp", "image_name", "image_tag",
                        "high_count", "medium_count", "low_count",
                        F.coalesce("total_vulnerabilities", F.lit(0)).alias("h_total"),
                        F.coalesce("critical_count", F.lit(0)).alias("h_critical"))
    series = ["image_name", "image_tag"]
    timed_all = base.filter(F.col("scan_timestamp").isNotNull())
    # An instant adds at most ``size`` entries to any history: its newest scans.
    # The limit is applied map-side before the shuffle (WindowGroupLimit), so
    # many scans at one instant never meet in one task.
    per_instant = Window.partitionBy(*series, "scan_timestamp").orderBy(F.desc("id"))
    kept = (timed_all.withColumn("_k", F.row_number().over(per_instant))
            .filter(F.col("_k") <= size).drop("_k"))
    timed = with_time_buckets(kept, series, bucket_hours, hot_rows, counted=scans)
    newest = Window.partitionBy(*series, "bucket").orderBy(F.desc("scan_timestamp"), F.desc("id"))
    tails = timed.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= size)
    before = Window.partitionBy(*series).orderBy("scan_timestamp", "id").rowsBetween(-size, -1)
    context = (tails.withColumn("_before", F.collect_list(_history_struct()).over(before))
               .groupBy(*series, "bucket")
               .agg(F.min_by("_before", F.struct("scan_timestamp", "id")).alias("_ctx"))
               .select(*series, "bucket", F.explode("_ctx").alias("c"))
               .select(*series, "bucket", F.col("c.ts").alias("scan_timestamp"), F.col("c.id").alias("id"),
                       F.col("c.scan_id").alias("scan_id"), F.col("c.total").alias("h_total"),
                       F.col("c.critical").alias("h_critical"), F.lit(False).alias("owner")))
    owners = timed.withColumn("owner", F.lit(True))
    rows = owners.unionByName(context, allowMissingColumns=True)
    frame = (Window.partitionBy(*series, "bucket")
             .orderBy("scan_timestamp", "id").rowsBetween(-size, -1))
    ties = Window.partitionBy(*series, "bucket", "scan_timestamp").orderBy("id")
    cutoff = F.col("scan_timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    # The first kept scan of an instant sees exactly the rows before the
    # instant; its list is the history of every scan at that instant.
    instant_hist = (rows.withColumn("raw", F.collect_list(_history_struct()).over(frame))
                    .withColumn("_first", F.row_number().over(ties) == 1)
                    .filter(F.col("owner") & F.col("_first"))
                    .select(*series, "scan_timestamp",
                            F.reverse(F.filter("raw", lambda e: e["ts"] > cutoff)).alias("history")))
    hist = timed_all.join(instant_hist, [*series, "scan_timestamp"])
    empty = F.array().cast(hist.schema["history"].dataType)
    untimed = base.filter(F.col("scan_timestamp").isNull()).withColumn("history", empty)
    return hist.unionByName(untimed)


def scan_history(scans: DataFrame) -> DataFrame:
    """Per scan: the scan ids of its trend history and its previous scan."""
    h = scan_histories(scans)
    return h.select("scan_id", F.transform("history", lambda e: e["scan_id"]).alias("history"),
                    F.try_element_at("history", F.lit(1))["scan_id"].alias("previous_scan_id"))


SCAN_HISTORY_SQL = """
WITH c AS (
  SELECT s.scan_id, s.id, t.scan_id AS hist_id, t.scan_timestamp AS hts, t.id AS hid,
         ROW_NUMBER() OVER (PARTITION BY s.id ORDER BY t.scan_timestamp DESC, t.id DESC) AS rn
  FROM scan_results s JOIN scan_results t
    ON s.image_name = t.image_name AND s.image_tag = t.image_tag
   AND t.scan_timestamp < s.scan_timestamp
   AND t.scan_timestamp > s.scan_timestamp - INTERVAL 30 DAYS)
SELECT s.scan_id,
       COALESCE((SELECT list(c.hist_id ORDER BY c.rn) FROM c WHERE c.id = s.id AND c.rn <= 10),
                []::VARCHAR[]) AS history,
       (SELECT c.hist_id FROM c WHERE c.id = s.id AND c.rn = 1) AS previous_scan_id
FROM scan_results s
"""


# Reference computation of the 30 features in DuckDB SQL; the history is a
# range self-join, which is fine for a test oracle but not for a fleet.
BUILD_SCAN_FEATURES_SQL = """
WITH agg AS (
  SELECT scan_id, COUNT(DISTINCT package_name) AS np, COUNT(DISTINCT cve_id) AS nc,
         COUNT(DISTINCT CASE WHEN severity IN ('CRITICAL', 'HIGH') THEN package_name END) AS nsp,
         AVG(cvss_score) AS cavg, MAX(cvss_score) AS cmax,
         STDDEV_POP(CAST(cvss_score AS DOUBLE)) AS cstd, MEDIAN(CAST(cvss_score AS DOUBLE)) AS cmed,
         COUNT(*) FILTER (WHERE exploit_available) AS nex, AVG(epss_score) AS eavg,
         MAX(epss_score) AS emax, COUNT(*) FILTER (WHERE epss_score > 0.5) AS nhe
  FROM vulnerabilities WHERE scan_id IS NOT NULL GROUP BY scan_id),
s AS (
  SELECT id, scan_id, scan_timestamp AS t, image_name, image_tag,
         COALESCE(total_vulnerabilities, 0) AS tot, COALESCE(critical_count, 0) AS crit,
         COALESCE(high_count, 0) AS hi, COALESCE(medium_count, 0) AS med, COALESCE(low_count, 0) AS lo
  FROM scan_results),
cand AS (
  SELECT s.id, p.scan_timestamp AS pts, COALESCE(p.total_vulnerabilities, 0) AS ptot,
         COALESCE(p.critical_count, 0) AS pcrit,
         ROW_NUMBER() OVER (PARTITION BY s.id ORDER BY p.scan_timestamp DESC, p.id DESC) AS rn
  FROM s JOIN scan_results p ON p.image_name = s.image_name AND p.image_tag = s.image_tag
   AND p.scan_timestamp < s.t AND p.scan_timestamp > s.t - INTERVAL 30 DAYS),
hist AS (
  SELECT id, COUNT(*) AS n, MAX(CASE WHEN rn = 1 THEN pts END) AS prev_ts,
         MAX(CASE WHEN rn = 1 THEN ptot END) AS prev_tot, MAX(CASE WHEN rn = 1 THEN pcrit END) AS prev_crit,
         MIN(pts) AS oldest_ts
  FROM cand WHERE rn <= 10 GROUP BY id),
j AS (
  SELECT s.*, a.*, h.n, h.prev_ts, h.prev_tot, h.prev_crit, h.oldest_ts,
         GREATEST(s.tot, 1) AS tt, GREATEST(COALESCE(a.np, 0), 1) AS pk, crit + hi + med + lo AS ssum
  FROM s LEFT JOIN agg a ON s.scan_id = a.scan_id LEFT JOIN hist h ON s.id = h.id)
SELECT j.scan_id, CAST(tot AS INTEGER) AS total_vulnerabilities, CAST(crit AS INTEGER) AS critical_count,
       CAST(hi AS INTEGER) AS high_count, CAST(med AS INTEGER) AS medium_count,
       CAST(lo AS INTEGER) AS low_count,
       crit / tt AS critical_ratio, hi / tt AS high_ratio, med / tt AS medium_ratio, lo / tt AS low_ratio,
       CAST(pk AS INTEGER) AS unique_packages, CAST(pk AS INTEGER) AS packages_with_vulns,
       tot / pk AS vuln_per_package,
       COALESCE(CAST(cavg AS DOUBLE), 0) AS avg_cvss_score, COALESCE(CAST(cmax AS DOUBLE), 0) AS max_cvss_score,
       COALESCE(cstd, 0) AS std_cvss_score, COALESCE(cmed, 0) AS median_cvss_score,
       CAST(COALESCE(nex, 0) AS INTEGER) AS exploitable_count, COALESCE(nex, 0) / tt AS exploit_ratio,
       COALESCE(CAST(eavg AS DOUBLE), 0) AS avg_epss_score, COALESCE(CAST(emax AS DOUBLE), 0) AS max_epss_score,
       CAST(COALESCE(nhe, 0) AS INTEGER) AS high_epss_count,
       CASE WHEN ssum = 0 THEN 0.0 ELSE
         - (CASE WHEN crit > 0 THEN crit / ssum * log2(crit / ssum) ELSE 0 END)
         - (CASE WHEN hi > 0 THEN hi / ssum * log2(hi / ssum) ELSE 0 END)
         - (CASE WHEN med > 0 THEN med / ssum * log2(med / ssum) ELSE 0 END)
         - (CASE WHEN lo > 0 THEN lo / ssum * log2(lo / ssum) ELSE 0 END) END AS severity_entropy,
       CAST(COALESCE(nc, 0) AS INTEGER) AS unique_cves, COALESCE(nc, 0) / pk AS cves_per_package,
       COALESCE(nsp, 0) / pk AS high_risk_package_ratio,
       CAST(COALESCE((epoch_us(t) - epoch_us(prev_ts)) // 86400000000, 0) AS INTEGER) AS days_since_last_scan,
       CASE WHEN n > 1 THEN n / (GREATEST((epoch_us(t) - epoch_us(oldest_ts)) // 86400000000, 1) / 7.0)
            ELSE 0.0 END AS scan_frequency,
       CASE WHEN n > 0 THEN (tot - prev_tot) / GREATEST(prev_tot, 1) ELSE 0.0 END AS vuln_growth_rate,
       CAST(CASE WHEN n > 0 THEN GREATEST(crit - prev_crit, 0) ELSE 0 END AS INTEGER) AS new_critical_count,
       CASE WHEN n > 0 THEN 2.0 * (crit - prev_crit) ELSE 0.0 END AS severity_trend_score
FROM j
"""


def _entropy(counts: list[Column], total: Column) -> Column:
    present = F.filter(F.array(*counts), lambda x: x > 0)
    ent = F.aggregate(present, F.lit(0.0).cast("double"),
                      lambda acc, x: acc - (x / total) * F.log2(x / total))
    ent = F.when(total > 0, ent).otherwise(F.lit(0.0))
    return F.when(ent == 0, F.lit(0.0)).otherwise(ent)


def build_scan_features(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """The 30 numeric features of every scan header, plus exact-decimal helpers.

    Returns one row per ``scans`` row: ``scan_id``, the 30 features, and the
    internal columns ``id``, ``scan_timestamp``, ``image_name``, ``image_tag``,
    ``cvss_avg_dec`` and ``epss_avg_dec`` used for stored rounding.
    """
    hist = scan_histories(scans)
    aggs = finding_aggregates(findings)
    s = hist.join(aggs, "scan_id", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0))

    total, critical = F.col("h_total"), F.col("h_critical")
    high, medium, low = zero("high_count"), zero("medium_count"), zero("low_count")
    t = F.greatest(total, F.lit(1)).cast("double")
    pk = F.greatest(zero("n_packages"), F.lit(1))
    prev = F.try_element_at("history", F.lit(1))
    oldest = F.try_element_at("history", F.lit(-1))
    n_hist = F.size("history")
    has = n_hist > 0
    days_last = F.when(has, whole_days_between("scan_timestamp", prev["ts"])).otherwise(0)
    span = F.greatest(whole_days_between("scan_timestamp", oldest["ts"]), F.lit(1))
    freq = F.when(n_hist > 1, n_hist / (span / F.lit(7.0))).otherwise(F.lit(0.0))
    growth = F.when(has, (total - prev["total"]) / F.greatest(prev["total"], F.lit(1)).cast("double")) \
        .otherwise(F.lit(0.0))
    new_crit = F.when(has, F.greatest(critical - prev["critical"], F.lit(0))).otherwise(F.lit(0))
    trend = F.when(has, (critical - prev["critical"]) * F.lit(2.0)).otherwise(F.lit(0.0))

    def dbl0(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    features = {
        "total_vulnerabilities": total, "critical_count": critical, "high_count": high,
        "medium_count": medium, "low_count": low,
        "critical_ratio": critical / t, "high_ratio": high / t, "medium_ratio": medium / t,
        "low_ratio": low / t,
        "unique_packages": pk, "packages_with_vulns": pk, "vuln_per_package": total / pk.cast("double"),
        "avg_cvss_score": dbl0("cvss_avg_dec"), "max_cvss_score": dbl0("cvss_max_dec"),
        "std_cvss_score": dbl0("cvss_std"), "median_cvss_score": dbl0("cvss_median"),
        "exploitable_count": zero("n_exploitable"), "exploit_ratio": zero("n_exploitable") / t,
        "avg_epss_score": dbl0("epss_avg_dec"), "max_epss_score": dbl0("epss_max_dec"),
        "high_epss_count": zero("n_high_epss"),
        "severity_entropy": _entropy([critical, high, medium, low], critical + high + medium + low),
        "unique_cves": zero("n_cves"), "cves_per_package": zero("n_cves") / pk.cast("double"),
        "high_risk_package_ratio": zero("n_severe_packages") / pk.cast("double"),
        "days_since_last_scan": days_last, "scan_frequency": freq,
        "vuln_growth_rate": growth, "new_critical_count": new_crit, "severity_trend_score": trend,
    }
    return s.select("scan_id", *[e.cast(FEATURE_COLUMNS[name]).alias(name)
                                 for name, e in features.items()],
                    "id", "scan_timestamp", "image_name", "image_tag",
                    F.coalesce("cvss_avg_dec", F.lit(0)).alias("cvss_avg_dec"),
                    F.coalesce("cvss_max_dec", F.lit(0)).alias("cvss_max_dec"),
                    F.coalesce("epss_avg_dec", F.lit(0)).alias("epss_avg_dec"))


def scan_features(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """The scan id and its 30 features, without the helper columns used for storage."""
    return build_scan_features(scans, findings).select("scan_id", *FEATURE_COLUMNS)


def stored_feature_values(features: DataFrame, extra: tuple = ()) -> DataFrame:
    """The 17 typed features rounded half away from zero to their stored types."""
    exact = {"avg_cvss_score": "cvss_avg_dec", "max_cvss_score": "cvss_max_dec",
             "avg_epss_score": "epss_avg_dec"}
    # A value outside its stored type (a ratio above 9.9999 when a header's
    # counts exceed its total) is stored as NULL rather than failing the run.
    cols = [F.col(exact.get(name, name)).try_cast(typ).alias(name) for name, typ in STORED_FEATURES.items()]
    return features.select("scan_id", *cols, *extra)


def features_json(features: DataFrame) -> Column:
    """All 30 unrounded features as one JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in FEATURE_COLUMNS]))


def recent_features(scans: DataFrame, findings: DataFrame, limit: int | None = 1000) -> DataFrame:
    """The 17 stored features of the newest ``limit`` scans (NULL times last, ties larger id).

    Only the chosen scans' findings are aggregated, and only scans of their
    images and tags that can be in their history are compared.
    """
    order = [F.desc_nulls_last("scan_timestamp"), F.desc("id")]
    if limit is not None:
        small = F.broadcast if limit <= 100_000 else lambda df: df
        newest = scans.orderBy(*order).limit(limit)
        findings = findings.join(small(newest.select("scan_id")), "scan_id", "left_semi")
        series = newest.groupBy(F.col("image_name").alias("_name"), F.col("image_tag").alias("_tag")).agg(
            F.min("scan_timestamp").alias("_oldest"))
        start = F.col("_oldest") - F.expr(f"INTERVAL '{24 * (HISTORY_DAYS + 1)}' HOUR")
        scans = (scans.join(small(series), F.col("image_name").eqNullSafe(F.col("_name"))
                            & F.col("image_tag").eqNullSafe(F.col("_tag")))
                 .filter(F.col("scan_timestamp").isNull() | (F.col("scan_timestamp") >= start)).select(*scans.columns))
    feats = build_scan_features(scans, findings).orderBy(*order)
    if limit is not None:
        feats = feats.limit(limit)
    return stored_feature_values(feats)


def all_stored_features(scans: DataFrame, findings: DataFrame) -> DataFrame:
    """Stored-rounding features of every scan, NULLs as 0, for training and scoring.

    Also carries the header counts the risk model and the rules read.
    """
    return model_features(build_scan_features(scans, findings))


def model_features(feats: DataFrame) -> DataFrame:
    """``all_stored_features`` from the rows of ``build_scan_features``."""
    extra = ("total_vulnerabilities", "critical_count", "high_count", "scan_timestamp", "id")
    return stored_feature_values(feats, extra).na.fill(0, subset=list(STORED_FEATURES) + list(extra[:3]))


def feature_profile(scans: DataFrame, findings: DataFrame, limit: int | None = 1000) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each stored feature."""
    rows = recent_features(scans, findings, limit)
    names = list(STORED_FEATURES)
    aggs = []
    for n in names:
        x = F.col(n).cast("double")
        aggs += [F.count(x).alias(f"{n}__count"), F.avg(x).alias(f"{n}__mean"),
                 F.stddev_samp(x).alias(f"{n}__std"), F.min(x).alias(f"{n}__min"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{n}__q"), F.max(x).alias(f"{n}__max")]
    wide = rows.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"{n}__count").alias("count"),
                 F.col(f"{n}__mean").alias("mean"), F.col(f"{n}__std").alias("std"),
                 F.col(f"{n}__min").alias("min"), F.col(f"{n}__q")[0].alias("p25"),
                 F.col(f"{n}__q")[1].alias("p50"), F.col(f"{n}__q")[2].alias("p75"),
                 F.col(f"{n}__max").alias("max")) for n in names])).alias("r"))
    return long.select("r.*")


def approx_feature_quantiles(scans: DataFrame, findings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and IQR of the anomaly inputs over every scan.

    One global aggregation of mergeable quantile sketches (rank error at most
    1/``accuracy``), so it runs map-side over any number of scans.
    """
    rows = all_stored_features(scans, findings)
    wide = rows.agg(*[F.percentile_approx(F.col(n).cast("double"), [0.25, 0.5, 0.75], accuracy)
                      .alias(n) for n in ANOMALY_INPUTS])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n)[0].alias("p25"), F.col(n)[1].alias("p50"),
                 F.col(n)[2].alias("p75")) for n in ANOMALY_INPUTS])).alias("r")).select("r.*")
    return long.withColumn("iqr", F.col("p75") - F.col("p25"))
