"""Operators that prepare text for training language models, as Spark jobs over document tables."""
