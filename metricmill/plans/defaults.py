"""Default parameters for the built-in queries.

A fixed timestamp and seed make query results reproducible. Scheduled jobs pass their own.
"""

from datetime import datetime

NOW = datetime(2024, 3, 14, 14, 7)
TODAY = NOW.date()
SEED = 42
