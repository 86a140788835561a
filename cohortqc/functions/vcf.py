"""Column expressions that parse gVCF text lines and apply the call filters.

A line is a header when it starts with '#', malformed when it has fewer than
ten tab-separated fields, otherwise a record. Genotype fields are looked up by
the record's own FORMAT keys (field 9) in its first sample column (field 10).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortqc.config import DP_ABOVE, GQ_AT_LEAST, MISSING_GT, PHASED_HET
from cohortqc.functions.text import digits_as_double, drop_trailing_cr, last_value_for_key

RECORD_FIELDS = ("CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", "SAMPLE")

HEADER, MALFORMED, RECORD = "header", "malformed", "record"

# Filter stages, in order; a record's stage is the last test it passes.
STAGES = ("record", "het", "dp", "gq")
STAGE_RECORD, STAGE_HET, STAGE_DP, STAGE_GQ = 0, 1, 2, 3


def clean_line(line: Column) -> Column:
    """Line text as parsed: one trailing carriage return removed."""
    return drop_trailing_cr(line)


def tab_fields(text: Column) -> Column:
    """All tab-separated fields, trailing empty ones kept (an empty line has one)."""
    return F.split(text, "\t", -1)


def line_kind(text: Column, fields: Column) -> Column:
    """'header', 'malformed' or 'record'."""
    return (
        F.when(text.startswith("#"), F.lit(HEADER))
        .when(F.size(fields) < 10, F.lit(MALFORMED))
        .otherwise(F.lit(RECORD))
    )


def field(fields: Column, name: str) -> Column:
    """One of the ten named record fields (null when the line is shorter)."""
    return F.get(fields, RECORD_FIELDS.index(name))


def format_keys(fields: Column) -> Column:
    return F.split(field(fields, "FORMAT"), ":", -1)


def sample_values(fields: Column) -> Column:
    return F.split(field(fields, "SAMPLE"), ":", -1)


def genotype_field(fields: Column, key: str) -> Column:
    """Raw text of one FORMAT key in the sample column: shorter list wins, last repeat wins."""
    return last_value_for_key(format_keys(fields), sample_values(fields), key)


def is_gt_missing(gt: Column) -> Column:
    """Absent GT, '.', './.' or '.|.'; a half call './1' and '' are not missing."""
    return gt.isNull() | gt.isin(*MISSING_GT)


def is_phased_het(gt: Column) -> Column:
    """Exactly '0|1' or '1|0'; null is false."""
    return F.coalesce(gt.isin(*PHASED_HET), F.lit(False))


def passes_depth(dp: Column, above: int = DP_ABOVE) -> Column:
    """DP is all ASCII digits and its value is strictly above the bound (any width)."""
    return F.coalesce(digits_as_double(dp) > F.lit(float(above)), F.lit(False))


def passes_quality(gq: Column, at_least: int = GQ_AT_LEAST) -> Column:
    """GQ is all ASCII digits and its value is at least the bound (any width)."""
    return F.coalesce(digits_as_double(gq) >= F.lit(float(at_least)), F.lit(False))


def filter_stage(gt: Column, dp: Column, gq: Column) -> Column:
    """Number of the last filter stage passed: 0 record, 1 het, 2 dp, 3 gq."""
    return (
        F.when(~is_phased_het(gt), F.lit(STAGE_RECORD))
        .when(~passes_depth(dp), F.lit(STAGE_HET))
        .when(~passes_quality(gq), F.lit(STAGE_DP))
        .otherwise(F.lit(STAGE_GQ))
    )


def stage_name(stage: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in STAGES]), (stage + 1).cast("int"))
