"""DataFrame operators: star construction, validation checks and quantiles."""
