"""Data dictionary for ride bookings."""

from farehouse.functions.text_types import Date, Number, Text, Time

# The 21 source columns in file order: column name, standard CSV header, type.
DATA_DICTIONARY = (
    ("booking_date", "Date", Date()),
    ("booking_time", "Time", Time()),
    ("booking_id", "Booking ID", Text(50)),
    ("booking_status", "Booking Status", Text(50)),
    ("customer_id", "Customer ID", Text(50)),
    ("vehicle_type", "Vehicle Type", Text(50)),
    ("pickup_location", "Pickup Location", Text(100)),
    ("drop_location", "Drop Location", Text(100)),
    ("avg_vtat", "Avg VTAT", Number()),
    ("avg_ctat", "Avg CTAT", Number()),
    ("cancelled_rides_by_customer", "Cancelled Rides by Customer", Number()),
    (
        "reason_for_cancelling_by_customer",
        "Reason for Cancelling by Customer",
        Text(255),
    ),
    ("cancelled_rides_by_driver", "Cancelled Rides by Driver", Number()),
    ("driver_cancellation_reason", "Driver Cancellation Reason", Text(255)),
    ("incomplete_rides", "Incomplete Rides", Number()),
    ("incomplete_rides_reason", "Incomplete Rides Reason", Text(255)),
    ("booking_value", "Booking Value", Number()),
    ("ride_distance", "Ride Distance", Number()),
    ("driver_ratings", "Driver Ratings", Number()),
    ("customer_rating", "Customer Rating", Number()),
    ("payment_method", "Payment Method", Text(50)),
)

RIDE_COLUMNS = tuple(name for name, _, _ in DATA_DICTIONARY)
RIDE_TYPES = {name: column_type for name, _, column_type in DATA_DICTIONARY}
CSV_HEADERS = {name: header for name, header, _ in DATA_DICTIONARY}
LENGTH_LIMITS = {
    name: column_type.limit
    for name, column_type in RIDE_TYPES.items()
    if isinstance(column_type, Text)
}
CAST_TYPES = {
    name: column_type
    for name, column_type in RIDE_TYPES.items()
    if not isinstance(column_type, Text)
}

# Sort order for selecting the latest version of a booking. The columns after date and time are tiebreakers
# that keep the result deterministic regardless of row order.
VERSION_ORDER_COLUMNS = tuple(name for name in RIDE_COLUMNS if name != "booking_id")

# Null placeholders written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The flag column (1 or null) and reason column for each kind of cancelled or incomplete ride.
FLAGS = {
    "customer": ("cancelled_rides_by_customer", "reason_for_cancelling_by_customer"),
    "driver": ("cancelled_rides_by_driver", "driver_cancellation_reason"),
    "incomplete": ("incomplete_rides", "incomplete_rides_reason"),
}

# SQL expressions over typed rides, shared by several jobs.
IS_CANCELLED = "(cancelled_rides_by_customer <=> 1 OR cancelled_rides_by_driver <=> 1)"
IS_COMPLETED = "booking_status = 'Completed'"
BOOKING_MONTH = "trunc(booking_date, 'month')"


def total(amount: str) -> str:
    """Return a SQL aggregate expression that sums ``amount``, treating nulls as 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS decimal(28,4))"
