"""Scalar helpers. Most return Spark SQL expression strings; none performs I/O."""
