"""Batch and streaming Spark jobs for an online shop with couriers and escrowed payments."""

__version__ = "0.1.0"
