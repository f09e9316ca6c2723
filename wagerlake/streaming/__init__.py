"""Streaming jobs that incrementally update stored tables as bets and payments arrive.

Exports arrive hours to weeks late and revenue must include every row, so no job sets a watermark.
Results do not depend on arrival order or batch boundaries. Every write is tagged with its batch,
so a job can be stopped at any point and restarted on the same warehouse.
"""
