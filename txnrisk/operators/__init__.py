"""Standalone DataFrame operators. Those that require fitting are ``pyspark.ml`` stages."""
