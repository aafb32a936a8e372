"""Structured Streaming versions of the reports and workflow tables.

The message table and the change log arrive as append-only files; these
operators read them with ``readStream`` and an explicit schema, keep state
in the checkpoint (watermarked, so it is bounded), and write through sinks
that are idempotent per micro-batch, so a restart from the checkpoint loses
and repeats nothing.
"""
