"""Structured Streaming jobs that incrementally update tables as raw files arrive.

Spend can arrive months late and duplicates can arrive at any time, so any watermark would drop
rows. The jobs therefore keep their state in the target tables rather than in a state store that
would grow without bound. Each micro-batch is reduced independently and merged into the affected
month partitions. The merges are associative and commutative, so the result does not depend on
arrival order, batch boundaries or restarts.
"""
