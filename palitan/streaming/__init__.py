"""Structured Streaming jobs that keep warehouse tables up to date.

Revisions can arrive years late and must still be applied, so no job uses a watermark. Unbounded
state is stored in partitioned tables rather than executor memory. Every micro-batch is idempotent,
so reprocessing one after a restart has no effect.
"""
