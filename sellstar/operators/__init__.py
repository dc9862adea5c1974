"""DataFrame-in, DataFrame-out jobs: staging, marts, profiling, analytics,
calendars, data-quality checks, reconciliations and quantile cut points."""
