"""Operators Spark lacks, built from DataFrame primitives: skew-safe ordered
series (timeline), the as-of join, exact percentiles and connected components."""
