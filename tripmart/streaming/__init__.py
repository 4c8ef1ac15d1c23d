"""Structured Streaming jobs: continuous CSV ingest, the live revenue mart and daily counts.

Every stream keeps its progress in a checkpoint folder, and every output it
writes is keyed by micro-batch id or is a full replacement, so a stop and
restart (or a replayed batch after a lost executor) never loses or doubles
rows.
"""
