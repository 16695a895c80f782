"""Data quality audits: input records that the reports drop, duplicate or assign to the wrong county."""
