"""Output storage: persisted tables and JSON documents."""
