"""Row-level expressions, built as Spark SQL strings so that wide projections are cheap to plan."""
