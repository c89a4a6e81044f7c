"""Results maintained from sample rows read as a stream of deliveries."""
