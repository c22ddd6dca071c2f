"""Build plans: jobs that materialize models as tables and refresh them on each run."""
