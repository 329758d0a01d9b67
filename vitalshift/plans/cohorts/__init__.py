"""Cross-subject analyses. Cohort size is unbounded, so cohort-level aggregates must be mergeable."""
