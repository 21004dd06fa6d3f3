"""Spark ML jobs: the fare regression and the movie recommender."""
