"""Does a measure go with what samples carry? A scan over all sites, and one fit over all samples.

Both work on sums. The measure is centred within each cohort first, so that sums of squares keep
their digits however far the values lie from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortqc.operators.sites import _CALLS
from cohortqc.plans.dataset import COHORT_HET_COUNTS_SQL, _decimal, _nullify
from cohortqc.runtime import settle

_SITE = ("Cohort", "CHROM", "POS", "REF", "ALT")
_SUMS = ("n", "x", "xx", "r", "rr")


def _variance(n: Column, x: Column, xx: Column, r: Column, rr: Column) -> Column:
    """Sample variance from count, sum and sum of squares; exactly 0 if all values are equal.

    ``r`` and ``rr`` are the same sums over the values' ranks. They are whole numbers, so they
    tell equal values from nearly equal ones, which the rounded sums cannot.
    """
    whole = "decimal(38,0)"
    equal = n.cast("decimal(18,0)") * rr.cast("decimal(19,0)") == (r.cast("decimal(18,0)") * r.cast("decimal(19,0)")).cast(whole)
    return F.when(equal, 0.0).otherwise(F.greatest((xx - x * x / n) / (n - 1), F.lit(0.0)))


def site_association(carried: DataFrame, samples: DataFrame, least: int = 2) -> DataFrame:
    """Per cohort and site: the mean ``value`` of the samples that carry it and of the others, with Welch's t.

    ``carried`` has a row for each ``Cohort, CHROM, POS, REF, ALT`` and ``file_path`` that holds the
    site, ``samples`` one for each sample: ``Cohort, file_path, value``. Sites with fewer than
    ``least`` samples on either side are left out. ``t`` is null if neither side varies. The others'
    sums are the cohort's less the carriers', so no table of samples by sites is ever built.
    """
    means = samples.groupBy("Cohort").agg(F.avg("value").alias("centre"))
    ranks = samples.select("Cohort", "value").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("Cohort").orderBy("value")).cast("bigint"))
    x, r = F.col("value") - F.col("centre"), F.col("rank")
    files = settle(samples.join(means, "Cohort").join(ranks, ["Cohort", "value"]).groupBy("Cohort", "file_path").agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(r).alias("r"), F.sum(r * r).alias("rr")))
    total = settle(files.groupBy("Cohort").agg(*[F.sum(c).alias(f"all_{c}") for c in _SUMS]).join(means, "Cohort"))
    carriers = carried.join(files, ["Cohort", "file_path"]).groupBy(*_SITE).agg(*[F.sum(c).alias(c) for c in _SUMS])
    both = carriers.join(total, "Cohort").where(f"n >= {least} and all_n - n >= {least}")
    a = [F.col(c) for c in _SUMS]
    b = [F.col(f"all_{c}") - F.col(c) for c in _SUMS]
    va, vb = _variance(*a), _variance(*b)
    return both.select(
        *_SITE, a[0].alias("n_carriers"), b[0].alias("n_others"), (F.col("centre") + a[1] / a[0]).alias("mean_carriers"),
        (F.col("centre") + b[1] / b[0]).alias("mean_others"), va.alias("va"), vb.alias("vb"), (a[1] / a[0] - b[1] / b[0]).alias("apart"),
    ).select(
        *_SITE, "n_carriers", "n_others", "mean_carriers", "mean_others",
        F.when((F.col("va") > 0) | (F.col("vb") > 0), F.col("apart") / F.sqrt(F.col("va") / F.col("n_carriers") + F.col("vb") / F.col("n_others"))).alias("t"))


def within_cohort_regression(rows: DataFrame, y: str, x: tuple[str, str]) -> DataFrame:
    """Least squares of ``y`` on two measures, with an intercept for each cohort: ``term, n, estimate, std_error``.

    Only rows with all three values count. Estimates are null unless the data determine both;
    errors are null too if no degrees of freedom are left. Two passes over the samples give one
    row of sums each.
    """
    spark = rows.sparkSession
    names = (*x, y)
    rows = rows.select("Cohort", *[F.col(c).cast("double").alias(c) for c in names]).dropna(subset=list(names))
    # The mean of equal values can differ from them in the last digit; then the value itself is the centre.
    centre = [F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)).alias(f"{c}_centre") for c in names]
    means = rows.groupBy("Cohort").agg(*centre)
    centred = settle(rows.join(means, "Cohort").select("Cohort", *[(F.col(c) - F.col(f"{c}_centre")).alias(v) for c, v in zip(names, "aby")]))
    s = centred.agg(F.count("*").alias("n"), F.count_distinct("Cohort").alias("k"),
                    *[F.coalesce(F.sum(F.col(p) * F.col(q)), F.lit(0.0)).alias(p + q) for p, q in ("aa", "ab", "bb", "ay", "by")]).first()
    estimates = errors = (None, None)
    spread = s.aa * s.bb - s.ab * s.ab
    if spread > 1e-12 * s.aa * s.bb:
        estimates = ((s.bb * s.ay - s.ab * s.by) / spread, (s.aa * s.by - s.ab * s.ay) / spread)
        free = s.n - s.k - 2
        if free > 0:
            rest = F.col("y") - F.col("a") * estimates[0] - F.col("b") * estimates[1]
            noise = centred.agg(F.sum(rest * rest)).first()[0] / free
            errors = ((noise * s.bb / spread) ** 0.5, (noise * s.aa / spread) ** 0.5)
    return spark.createDataFrame(
        [(term, s.n, e, error) for term, e, error in zip(x, estimates, errors)], "term string, n bigint, estimate double, std_error double")


# Reference SQL (DuckDB): every site against every sample, and the normal equations.

IQ_SITE_ASSOCIATION_SQL = f"""WITH {_CALLS},
samples AS (
  SELECT * FROM (SELECT Cohort, GZ_File, {_decimal(_nullify("IQ"))} AS IQ FROM matches WHERE Note = 'NORMAL') WHERE IQ IS NOT NULL
),
sites AS (SELECT Cohort, CHROM, POS_text AS POS, REF, ALT, list(DISTINCT file_path) AS carriers FROM calls GROUP BY ALL),
sides AS (SELECT s.*, p.IQ, list_contains(s.carriers, p.GZ_File) AS carries FROM sites s JOIN samples p ON p.Cohort = s.Cohort),
stats AS (
  SELECT Cohort, CHROM, POS, REF, ALT, count(*) FILTER (WHERE carries) AS n_carriers, count(*) FILTER (WHERE NOT carries) AS n_others,
         avg(IQ) FILTER (WHERE carries) AS mean_carriers, avg(IQ) FILTER (WHERE NOT carries) AS mean_others,
         CASE WHEN min(IQ) FILTER (WHERE carries) = max(IQ) FILTER (WHERE carries) THEN 0 ELSE var_samp(IQ) FILTER (WHERE carries) END AS v1,
         CASE WHEN min(IQ) FILTER (WHERE NOT carries) = max(IQ) FILTER (WHERE NOT carries) THEN 0 ELSE var_samp(IQ) FILTER (WHERE NOT carries) END AS v2
  FROM sides GROUP BY ALL
)
SELECT Cohort, CHROM, POS, REF, ALT, n_carriers, n_others, mean_carriers, mean_others,
       CASE WHEN v1 > 0 OR v2 > 0 THEN (mean_carriers - mean_others) / sqrt(v1 / n_carriers + v2 / n_others) END AS t
FROM stats WHERE n_carriers >= 2 AND n_others >= 2"""

IQ_HET_REGRESSION_SQL = f"""WITH rows_used AS (SELECT * FROM ({COHORT_HET_COUNTS_SQL}) WHERE Age IS NOT NULL AND IQ IS NOT NULL AND Het_Count IS NOT NULL),
c AS (
  SELECT Cohort, Het_Count - avg(Het_Count) OVER w AS a, Age - avg(Age) OVER w AS b, IQ - avg(IQ) OVER w AS y
  FROM rows_used WINDOW w AS (PARTITION BY Cohort)
),
s AS (SELECT count(*) AS n, count(DISTINCT Cohort) AS k, sum(a * a) AS aa, sum(a * b) AS ab, sum(b * b) AS bb, sum(a * y) AS ay, sum(b * y) AS by_ FROM c),
e AS (SELECT *, aa * bb - ab * ab AS d, (bb * ay - ab * by_) / d AS ea, (aa * by_ - ab * ay) / d AS eb FROM s),
v AS (SELECT any_value(e) AS e, sum((y - a * e.ea - b * e.eb) ** 2) / (any_value(e.n) - any_value(e.k) - 2) AS noise FROM c, e)
SELECT 'Het_Count' AS term, e.n AS n, e.ea AS estimate, sqrt(noise * e.bb / e.d) AS std_error FROM v
UNION ALL SELECT 'Age', e.n, e.eb, sqrt(noise * e.aa / e.d) FROM v"""
