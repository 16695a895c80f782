"""Jobs that load, validate and maintain the stored ballot list, voter file and report."""
