"""Column names of the raw feed, the canonical sales table and the merge key."""

from __future__ import annotations

# Fields a raw sale record can carry, as the open-data source names them,
# in the source's (alphabetical) order; apartment_number only appears in
# later deliveries.
SOURCE_FIELDS = [
    "address",
    "block",
    "borough",
    "building_class_at_present",
    "building_class_at_time_of",
    "building_class_category",
    "commercial_units",
    "gross_square_feet",
    "land_square_feet",
    "lot",
    "neighborhood",
    "residential_units",
    "sale_date",
    "sale_price",
    "tax_class_at_present",
    "tax_class_at_time_of_sale",
    "total_units",
    "year_built",
    "zip_code",
    "apartment_number",
]

# Canonical sales column -> source field it is taken from, in table order.
CANONICAL_COLUMNS = {
    "sale_date": "sale_date",
    "sale_price": "sale_price",
    "zip_code": "zip_code",
    "borough": "borough",
    "neighborhood": "neighborhood",
    "address": "address",
    "gross_sqft": "gross_square_feet",
    "land_sqft": "land_square_feet",
    "building_class": "building_class_at_time_of",
    "tax_class": "tax_class_at_time_of_sale",
    "total_units": "total_units",
    "block": "block",
    "lot": "lot",
}

# Columns that identify one sale; the latest arriving copy of a sale wins.
SALE_KEY = ["block", "lot", "sale_date", "sale_price"]

# Arrival order of a landed row: a later batch, then a later position, is newer.
ARRIVAL = ["_batch_id", "_row_pos"]

# Rolling-median frames, in rows of the monthly series.
ROLLING_WINDOWS = (3, 6, 12)

SALES_COLUMNS = list(CANONICAL_COLUMNS) + ARRIVAL
