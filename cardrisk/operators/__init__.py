"""DataFrame-to-DataFrame operators and fitted estimators."""
