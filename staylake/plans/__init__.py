"""Warehouse tables, the models that populate them and the batch jobs that refresh them."""
