"""Storage I/O for the raw export, stored tables and scratch space."""
