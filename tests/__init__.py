"""Library test suite. Tests on full tables require the TEST_DATA_DIR environment variable."""
