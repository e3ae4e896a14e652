"""Reusable panel operators.

Every operator takes the series key columns explicitly, so the same code
serves six countries or a hundred thousand metered areas.  Operators that
look along a series partition the work by (series, time block) instead of by
series alone, so one long or hot series never becomes a single task.
"""
