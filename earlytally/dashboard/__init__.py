"""The public dashboard: its files, its tables and charts, and the archive of past elections."""
