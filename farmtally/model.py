"""Data model for the production statistics: commodities, periods, keys and input schemas."""

# Each commodity has its own table, e.g. milk_production.
COMMODITIES = ("Milk", "Cheese", "Honey", "Coffee", "Yogurt")

# Reported monthly or quarterly; their annual rows are rollups of those reports.
MONTHLY_COMMODITIES = ("Milk", "Cheese")

# Period labels as they appear in the source reports.
WHOLE_YEAR = "YEAR"
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
QUARTERS = ("JAN THRU MAR", "APR THRU JUN", "JUL THRU SEP", "OCT THRU DEC")

# Key columns for site reports and for the consolidated table.
REPORT_KEY = ("commodity", "site_id", "year", "period")
ANNUAL_KEY = ("state", "year", "commodity")
ANNUAL_COLUMNS = (*ANNUAL_KEY, "total_production")

# Columns required in every report source, mapped to their CSV header names.
REQUIRED_COLUMNS = {
    "year": "Year",
    "period": "Period",
    "state_ansi": "State_ANSI",
    "value": "Value",
}

# Column names of the consolidated table in CSV files and JSON records.
ANNUAL_HEADER = ("State", "Year", "commodity", "total_production")

REPORT_SCHEMA = "year int, period string, state_ansi bigint, value string, site_id bigint, received_at timestamp_ntz"
STATE_SCHEMA = "state string, state_ansi bigint"
ANNUAL_SCHEMA = "state string, year int, commodity string, total_production bigint"
DELIVERY_SCHEMA = "file_id bigint, file_name string, commodity string, received_at timestamp_ntz, csv_text string"
REVISION_SCHEMA = (
    "revision_id bigint, commodity string, site_id bigint, year int, period string, state_ansi bigint, "
    "change_kind string, value string, revised_at timestamp_ntz, received_at timestamp_ntz"
)
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, request_kind string, states array<string>, "
    "commodities array<string>, year_from int, year_to int, "
    "grid struct<sort_column:string, descending:boolean, state_contains:string, page_no:int>"
)
