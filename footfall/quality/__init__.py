"""Data quality: pre-load export validation, post-load model checks and diagnostic audits."""
