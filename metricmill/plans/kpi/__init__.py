"""Daily feed and messenger KPIs, and the report built from them."""
