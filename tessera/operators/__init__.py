"""DataFrame-to-DataFrame operators: algebra, layouts, sampling, tiling, profiling."""
