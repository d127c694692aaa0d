"""The operational dashboard: delivery, cost, fulfillment, inventory and customer panels."""
