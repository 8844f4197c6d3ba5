"""Column expressions shared by batch and streaming jobs."""

from daybook.functions.logparse import parse_log
from daybook.functions.timefmt import day_hour, utc_wall_clock

__all__ = ["parse_log", "utc_wall_clock"]
