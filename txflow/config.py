"""Constants shared by the jobs. They are defaults; functions take them as parameters."""

# Marker that identifies a message already tagged by the republish job, and the
# prefix the job puts in front of a copy (marker, colon, one space).
TAG_MARKER = "updatedo"
TAG_PREFIX = "updatedo: "

# Size buckets for transaction amounts: above LARGE_LIMIT is Large, above
# AVERAGE_LIMIT is Average, anything else (including unreadable amounts) is Low.
AVERAGE_LIMIT = 300.0
LARGE_LIMIT = 450.0
LOW, AVERAGE, LARGE = "Low", "Average", "Large"

# Map key used for a transaction line that has no type field.
UNKNOWN_TYPE = "(unknown)"

# Text layout of the event time inside a transaction line (month first, 24-hour clock).
EVENT_TIME_PATTERN = "MM/dd/yyyy HH:mm:ss"

# Event-time window of the account summary and the lateness the stream tolerates.
SUMMARY_WINDOW = "5 minutes"
SUMMARY_WINDOW_SECONDS = 300
WATERMARK_DELAY = "10 minutes"
WATERMARK_DELAY_SECONDS = 600

DAY_SECONDS = 86400
HOUR_SECONDS = 3600

# Topic names of the transaction feed.
TX_TOPIC = "payments.tx"
LEGACY_TX_TOPIC = "payments.tx.legacy"
KEYED_TX_TOPIC = "payments.tx.keyed"
