"""Key column names shared by the library's tables."""

USER = "user_id"
BUSINESS = "business_id"
NEIGHBOUR = "neighbour_id"

# PAIR_KEY identifies a cell of the rating matrix; NEIGHBOUR_KEY identifies a pair of businesses.
PAIR_KEY = [USER, BUSINESS]
NEIGHBOUR_KEY = [BUSINESS, NEIGHBOUR]
