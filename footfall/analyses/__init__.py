"""Analyses beyond the dashboard KPIs: funnels, sales, content, retention, attribution and models.

Each takes flattened events. Analyses of products or custom parameters need the array columns that
``flatten_events_without_ids`` preserves; all others also run on the stored event fact table.
"""
