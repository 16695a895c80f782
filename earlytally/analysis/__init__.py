"""Analyses beyond the dashboard: turnout, pace, voting habits, entity resolution and estimates."""
