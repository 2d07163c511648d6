FROM $govern_orders
