"""Incrementally updated tables shared by the batch and streaming jobs.

Each batch's raw changes are written first, followed by all derived data, with every write tagged with the batch
label. Merges are idempotent: after an interruption, the same batch is merged again and completed writes are skipped.
"""
