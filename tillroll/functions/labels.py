"""Lookup rules expressed as CASE expressions, so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signup traffic source -> (shared channel name, is paid).
SIGNUP_CHANNELS = {
    "Search": ("Paid Search", True),
    "Facebook": ("Paid Social", True),
    "Display": ("Display & Video", True),
    "Organic": ("Organic", False),
    "Email": ("Email", False),
}

# Visit traffic source -> (shared channel name, is paid).
VISIT_CHANNELS = {
    "Adwords": ("Paid Search", True),
    "Facebook": ("Paid Social", True),
    "YouTube": ("Display & Video", True),
    "Organic": ("Organic", False),
    "Email": ("Email", False),
}

# Customer region of each cleaned country; every other country is 'Other'.
REGIONS = {
    "North America": ["United States"],
    "Asia Pacific": ["China", "South Korea", "Japan", "Australia"],
    "Latin America": ["Brazil", "Colombia"],
    "Europe": ["United Kingdom", "France", "Germany", "Spain", "Belgium", "Poland", "Austria"],
}

# Local spellings of country names and their English form.
COUNTRY_ALIASES = {"Brasil": "Brazil", "Deutschland": "Germany", "España": "Spain", "Espana": "Spain"}

# Funnel depth of each web event type.
FUNNEL_STEPS = {"home": 1, "department": 2, "product": 3, "cart": 4, "purchase": 5, "cancel": 6}


def _lookup(source: Column, mapping: dict, pick: int, default) -> Column:
    expr = None
    for key, value in mapping.items():
        v = value[pick] if isinstance(value, tuple) else value
        expr = F.when(source == key, F.lit(v)) if expr is None else expr.when(source == key, F.lit(v))
    return expr.otherwise(F.lit(default))


def signup_channel(traffic_source: Column) -> tuple[Column, Column]:
    return (_lookup(traffic_source, SIGNUP_CHANNELS, 0, "Unknown"),
            _lookup(traffic_source, SIGNUP_CHANNELS, 1, False))


def visit_channel(traffic_source: Column) -> tuple[Column, Column]:
    return (_lookup(traffic_source, VISIT_CHANNELS, 0, "Unknown"),
            _lookup(traffic_source, VISIT_CHANNELS, 1, False))


def region_of(country: Column) -> Column:
    expr = None
    for region, countries in REGIONS.items():
        cond = country.isin(countries)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit("Other"))


def funnel_step(event_type: Column) -> Column:
    return _lookup(event_type, FUNNEL_STEPS, 0, None).cast("bigint")


def clean_country(country: Column) -> Column:
    trimmed = F.trim(country)
    expr = F.when(trimmed.isNull() | (trimmed == ""), F.lit("Unknown"))
    for local, english in COUNTRY_ALIASES.items():
        expr = expr.when(trimmed == local, F.lit(english))
    return expr.otherwise(trimmed)


def unknown_if_blank(c: Column) -> Column:
    trimmed = F.trim(c)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("Unknown")).otherwise(trimmed)


def price_band(retail_price: Column) -> Column:
    """Retail price band; lower bounds inclusive, NULL falls to the top band."""
    return (F.when(retail_price < 25, "1. Under $25")
            .when(retail_price < 50, "2. $25-$50")
            .when(retail_price < 100, "3. $50-$100")
            .when(retail_price < 250, "4. $100-$250")
            .otherwise("5. $250+"))
