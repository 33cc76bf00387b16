"""Declared schemas of the seven raw source tables.

Every column is nullable: keys are checked by the quality layer, never assumed.
Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_DDL = {
    "users": (
        "id bigint, first_name string, last_name string, email string, age bigint, gender string, "
        "state string, street_address string, postal_code string, city string, country string, "
        "latitude double, longitude double, traffic_source string, created_at timestamp_ntz, user_geom string"
    ),
    "order_headers": (
        "order_id bigint, user_id bigint, status string, gender string, created_at timestamp_ntz, "
        "shipped_at timestamp_ntz, delivered_at timestamp_ntz, returned_at timestamp_ntz, num_of_item bigint"
    ),
    "order_items": (
        "id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, status string, "
        "created_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, returned_at timestamp_ntz, "
        "sale_price double"
    ),
    "products": (
        "id bigint, cost double, category string, name string, brand string, retail_price double, "
        "department string, sku string, distribution_center_id bigint"
    ),
    "inventory_items": (
        "id bigint, product_id bigint, created_at timestamp_ntz, sold_at timestamp_ntz, cost double, "
        "product_category string, product_name string, product_brand string, product_retail_price double, "
        "product_department string, product_sku string, product_distribution_center_id bigint"
    ),
    "distribution_centers": (
        "id bigint, name string, latitude double, longitude double, distribution_center_geom string"
    ),
    "web_events": (
        "id bigint, user_id bigint, sequence_number bigint, session_id string, created_at timestamp_ntz, "
        "ip_address string, city string, state string, postal_code string, browser string, "
        "traffic_source string, uri string, event_type string"
    ),
}

RAW_TABLES = tuple(RAW_DDL)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "double": DoubleType(), "string": StringType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """Build a schema from 'name type, ...' without needing a running session."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], nullable=True))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in RAW_DDL.items()}

# Tables that have a creation time, for load manifests and date profiles.
CREATED_AT_TABLES = ("users", "order_headers", "order_items", "inventory_items", "web_events")
