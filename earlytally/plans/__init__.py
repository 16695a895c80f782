"""DataFrame transformations shared by most jobs."""
