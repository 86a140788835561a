"""cohortqc: quality control of gVCF variant files across sample cohorts, on Spark.

The library matches sample metadata to gzipped gVCF files by name prefix, filters
variant records by phased heterozygous genotype, read depth and genotype quality,
counts the records left after each filter stage, joins those counts to the
metadata and derives per-cohort datasets, reports and QC tables.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
