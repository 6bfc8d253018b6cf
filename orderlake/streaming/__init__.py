"""Incremental processing: raw tables consumed as streams with checkpoints."""
