"""Daily models with one row per subject and day."""
