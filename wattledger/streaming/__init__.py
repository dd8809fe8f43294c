"""Structured Streaming jobs.

Order-independent jobs take streaming DataFrames and their target tables, and return a writer on which
the caller sets the checkpoint and trigger. Order-dependent jobs take one micro-batch at a time in
arrival order, as produced by ``StreamInput.run_in_order``. Writes are idempotent across batch retries.

Agents may upload after days offline, so late data is never dropped and state never expires. Per-sample,
per-minute and per-day state is therefore stored in the output tables, and each batch reads only the
partitions and key ranges that overlap its own rows.
"""
