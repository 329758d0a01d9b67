"""Sample-level run data and heart-rate backfill from watch readings."""
