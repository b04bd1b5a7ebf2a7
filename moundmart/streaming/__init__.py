"""Structured Streaming jobs that incrementally maintain warehouse tables.

Data may arrive arbitrarily late, so no watermark could bound a state store. The jobs keep their
state in warehouse tables instead. Each upserts absolute values by key, so results do not depend on
arrival order, micro-batch boundaries or batch replays.
"""
