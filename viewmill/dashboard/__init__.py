"""Serving layer for gold: SQL views, dashboard charts and customer scorecards."""
