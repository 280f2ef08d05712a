"""DataFrame-to-DataFrame operators: cleaning, profiling, retention, trends, quality, measures."""
