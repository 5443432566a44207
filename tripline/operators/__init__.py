"""DataFrame-to-DataFrame operators: cleaning, parsing, checks, summaries and reports."""
