"""Plans: the shared workspace of prepared tables and fitted models, and the end-to-end jobs."""
