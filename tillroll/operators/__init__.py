"""DataFrame-to-DataFrame operators: enrichment, reports, feed and register checks."""
