"""DataFrame operators: cleaning, profiling, clustering, scoring and serving."""
