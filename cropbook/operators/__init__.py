"""DataFrame-to-DataFrame operators: admission, sheet loading, catalogues, reports, checks."""
