"""Default query parameters for the May 2021 sample feed. The sample salts are not secret."""

from feedmirror.runs import Run

SALT = "test-salt"
NEXT_SALT = "next-salt"
SYSTEM_ID = "test_feed"

FIRST_FILE_LOAD = "2021-05-26"
DAILY_RUN = Run("job-1", "2021-06-01", "2021-06-01 03:00:00")
CAPTURE_RUN = Run("job-1", "2021-05-25", "2021-05-25 03:00:00")
MERGE_RUN = Run("job-1", "2021-05-01", "2021-05-01 12:00:00")

TOMBSTONE_CUTOFF = "2021-04-01 00:00:00"
RESTORE_TIMESTAMP = "2021-05-10 23:59:59"
WEEK_AFTER_RESTORE = "2021-05-17 23:59:59"
RETRACTED_LOAD = "2021-05-13"
AUDIT_SEED = "audit-1"

# Dates at which a stream replay is stopped and restarted.
MIDDLE_OF_LOG = "2021-05-10"
MIDDLE_OF_FILES = "2021-05-31"
