"""Spark jobs for recommending movies from explicit ratings."""
