"""Structured Streaming jobs: the batch operators applied to micro-batches.

Sources are parameters: the landed tables as file streams here, a broker
topic where a Kafka connector is installed.  Every job keeps its progress
and state in a checkpoint folder and writes each micro-batch so that a
replayed batch replaces what it wrote before, never adding to it.
"""
