"""Sources and sinks: landed LIBSVM deliveries, the curated examples table, exports."""
