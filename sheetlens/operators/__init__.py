"""DataFrame -> DataFrame operators: profiling, filters, browsing and charts."""
