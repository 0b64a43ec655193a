"""Default reporting dates. Every job that uses one also accepts it as an argument."""

from datetime import date

# The last closed quarter. Reports are as of its end; models are trained on earlier data.
QUARTER_START = date(2025, 4, 1)
QUARTER_END = date(2025, 6, 30)

# Start of the demand forecast's four-week holdout period.
FORECAST_START = date(2025, 6, 1)

# As-of date for reports that include files landed after the quarter closed.
LANDING_END = date(2025, 8, 31)

# Days on which the shop's exports were faulty, and whose loads should be rolled back.
BAD_EXPORT_DAYS = date(2024, 5, 21), date(2025, 1, 8), date(2025, 6, 11)
