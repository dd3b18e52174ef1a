"""Domain constants and business rules for the shop."""

from datetime import date

# Start date for the initial load into an empty table.
FIRST_TRADING_DAY = date(2022, 1, 1)

MODEL_2000 = "Model 2000"
MODEL_4000 = "Model 4000"
PRODUCTS = (MODEL_2000, MODEL_4000)

# Dispatch statuses, in lifecycle order.
RECEIVED = "Order Received"
CONFIRMED = "Order Confirmed"
DISPATCHED = "Dispatched"
DISPATCH_STATUSES = (RECEIVED, CONFIRMED, DISPATCHED)

# Delivery statuses of a dispatched order. The last two are terminal.
IN_TRANSIT = "In Transit"
DELIVERED = "Delivered"
UNSUCCESSFUL = "Unsuccessful"
DELIVERY_STATUSES = (IN_TRANSIT, DELIVERED, UNSUCCESSFUL)

# An order is aged once it is more than this many days old.
AGE_LIMIT_DAYS = 3

# Dispatches up to the end of this hour count as early and have a much higher failure rate.
LAST_EARLY_HOUR = 4

# Cumulative probabilities of (In Transit, In Transit or Delivered); the remainder is Unsuccessful.
RECENT_EARLY_PROBABILITIES = (0.4, 0.6)
RECENT_REGULAR_PROBABILITIES = (0.3, 0.99)
AGED_EARLY_PROBABILITIES = (0.0, 0.8)
AGED_REGULAR_PROBABILITIES = (0.0, 0.99)

# Expected value ranges (inclusive).
ORDERS_PER_DAY = (50, 149)
QUANTITY_RANGE = (1, 9)
AGE_RANGE = (9, 74)
AGE_RANGE_BY_PRODUCT = {MODEL_2000: (11, 74), MODEL_4000: (9, 25)}

# Mean and standard deviation of each stage's duration, in hours.
STAGE_HOURS = {
    "received_h": (0.2, 0.01),
    "confirmed_h": (0.9, 0.2),
    "dispatched_h": (6.0, 0.5),
    "transit_h": (1.0, 0.2),
    "delivered_h": (26.0, 4.0),
    "failed_h": (26.0, 8.0),
}
