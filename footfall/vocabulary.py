"""Shop event types and the settings that published metrics depend on."""

# Event types are case-sensitive and not limited to this list; these get special handling.
PAGE_VIEW = "page_view"
SEARCH = "search"
CART_ADD = "add_product_to_cart"
CART_REMOVE = "remove_product_from_cart"
ORDER = "placed_order"
SIGN_UP = "sign_up_success"
RECOMMENDATION_CLICKS = (
    "visit_related_product",
    "visit_recently_visited_product",
    "visit_personal_recommendation",
)

# Placeholder for a missing event type or referring site in reports.
NONE_LABEL = "(none)"

# An inactivity gap strictly longer than this ends a session.
TIMEOUT_MINUTES = 8
# Under the "switch" policy, a device change after this much inactivity also ends a session.
DEVICE_SWITCH_MINUTES = 2
# Candidate timeouts to evaluate, and the standard ones used in web analytics.
CANDIDATE_TIMEOUTS = (5, 6, 7, 8, 9, 10)
CUSTOMARY_TIMEOUTS = (15, 30, 60)

# Gap and duration histograms have 120 bins from 0 to 40 minutes.
HISTOGRAM_BINS = 120
HISTOGRAM_MINUTES = 40

# Published names of the two order metrics.
MEDIAN_VISITS = "median_visits_before_order"
MEDIAN_MINUTES = "median_session_duration_minutes_before_order"
