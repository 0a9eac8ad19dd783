"""Warehouse plans: silver cleansing, the gold star schema, data-quality
checks, sales reports and the load jobs that write them."""
