"""DataFrame-to-DataFrame operators; none of them collects data to the driver
beyond bounded scalars (a handful of grid moments, partition counts or level ids)."""
