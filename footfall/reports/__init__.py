"""Tables for a user acquisition dashboard: metrics and classifications, without presentation markup."""
