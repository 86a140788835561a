"""Fixed vocabulary of the workload: thresholds, tokens and names."""

# Genotypes that count as a phased heterozygous call.
PHASED_HET = ("0|1", "1|0")

# Genotypes that count as missing (besides an absent GT key).
MISSING_GT = (".", "./.", ".|.")

# Read depth must be strictly above this; genotype quality at least GQ_AT_LEAST.
DP_ABOVE = 20
GQ_AT_LEAST = 30

# Suffix replacing the final ".gz" of a variant file name in its filtered output.
FILTERED_SUFFIX = ".het_dp20_gq30.gz"

# Metadata values read as missing: the default missing-value tokens of a
# pandas CSV read, matched exactly.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Metadata columns the pipeline carries; only SampleID is required.
METADATA_COLUMNS = ("SampleID", "Age", "Ancestry", "IQ")
OPTIONAL_METADATA = ("Age", "Ancestry", "IQ")

# Numeric measures summarised by the cohort report.
REPORT_MEASURES = ("Age", "IQ", "Het_Count")

# Funnel counters, in filter order.
FUNNEL_COUNTS = ("N_Records", "After_GT_Het", "After_DP", "After_GQ", "Het_Count")

# Column orders of the written tables.
MANIFEST_COLUMNS = ("SampleID", "Age", "Ancestry", "IQ", "Cohort", "GZ_File", "Line_Count", "Note")
PROGRESSIVE_COLUMNS = (
    "SampleID", "Age", "Ancestry", "IQ", "Cohort", "GZ_File", "Filtered_GZ_File",
    "N_Records", "After_GT_Het", "After_DP", "After_GQ", "Het_Count",
)
DATASET_COLUMNS = ("SampleID", "Age", "Ancestry", "IQ", "Cohort", "Het_Count")

# Folder name prefix of a cohort and the metadata file inside it.
COHORT_PREFIX = "Cohort_"
METADATA_FILE = "metadata.tsv"

# Match status of a metadata row.
NORMAL, MISSING, MULTIPLE_MATCH = "NORMAL", "MISSING", "MULTIPLE_MATCH"

# Line that opens a new run of the pipeline in its log.
RUN_START_LINE = "[INFO] Running check_inputs"
MERGE_FINISHED_PREFIX = "[OK] Merge finished"
