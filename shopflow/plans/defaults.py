"""Parameter values the dashboard uses when a query is run without them."""

# The day the dashboard reports on (UTC for devices, shop time for orders).
REPORT_DAY = "2024-03-08"
# The device looked up by support: the shared kiosk in the shop.
SUPPORT_DEVICE = "mid_77"
# The sales search box: day, keyword, page offset and page size.
SEARCH_DAY = "2024-03-08"
SEARCH_KEYWORD = "watch"
SEARCH_OFFSET = 0
SEARCH_PAGE_SIZE = 20
# Age band edges for the sales breakdown.
AGE_BAND_EDGES = (20, 30)
