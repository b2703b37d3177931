"""Multi-step jobs that read the export and refresh the stored tables. All are safe to rerun."""
