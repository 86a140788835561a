"""DataFrame operators: cohorts, matching, variant lines, run log, sites, report."""
