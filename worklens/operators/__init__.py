"""DataFrame -> DataFrame transforms of the work-item domain."""
