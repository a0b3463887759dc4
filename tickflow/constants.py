"""Names and settings shared by the jobs."""

# Topic names of the two feeds.
PRICE_TOPIC = "stock_prices"
VOLUME_TOPIC = "stock_volumes"

# Consumer groups of the loaders, and the topic each one reads.
PRICE_GROUP = "price-loader"
VOLUME_GROUP = "volume-loader"
GROUP_OF_TOPIC = {PRICE_TOPIC: PRICE_GROUP, VOLUME_TOPIC: VOLUME_GROUP}

# Output table names; the price table's time partitions are named after it.
PRICE_TABLE = "stock_prices"
VOLUME_TABLE = "stock_volumes"
ANALYTICS_TABLE = "stock_analytics_data"

# Moving averages cover this row and up to four before it.
MOVING_AVG_ROWS = 5

# A load run reads at most this many messages per topic, or polls this long.
BATCH_MAX_MESSAGES = 10_000
BATCH_MAX_SECONDS = 5.0

# The loaders run on this interval.
RUN_INTERVAL = "2 minutes"

# Longest symbol a table accepts.
SYMBOL_MAX_CHARS = 6

# Database inserts go in chunks of this many rows, with this many attempts.
INSERT_CHUNK_ROWS = 1_000
WRITE_ATTEMPTS = 3
