"""Policy analytics: which categories, brands and reasons drive returns, and what they cost.

Ranks and overall shares are computed after aggregating to one row per category, brand or reason, so their window
partitions do not grow with the number of orders.
"""

# Default lookback period, in full months.
REVIEW_MONTHS = 6
