"""Fixed settings that make the built-in queries reproducible."""

from datetime import UTC, datetime

# Timestamps after this cutoff are rejected as future-dated.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)

# Drift detection compares records at or after this cutoff with the earlier baseline.
RECENT_FROM = datetime(2025, 3, 8, tzinfo=UTC)

# Models train on records before this cutoff and score records at or after it.
SCORE_FROM = datetime(2025, 3, 11, tzinfo=UTC)

# Generated data uses every ID from SAT-001 to SAT-999.
GENERATED_SATELLITES = 999
