"""Reports over cleaned sales and line items.

Each report takes DataFrames and returns a DataFrame, so it works on warehouse views, a manager's
filtered data and a stream's changed rows. ``sales`` has one row per ticket and ``lines`` one per line item;
``items`` are line items enriched with their product's latest ``product_name`` and ``category``.
"""
