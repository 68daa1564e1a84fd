"""Batch jobs. Each takes ``(spark, input_dir, output_dir)`` and returns its result.

Jobs validate their inputs and publish atomically, so they are safe to rerun after an interruption.
"""
