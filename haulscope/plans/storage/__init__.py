"""Read-optimized fact table layouts: partitioned by month or bucketed by shipment."""
