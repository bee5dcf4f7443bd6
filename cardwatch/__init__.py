"""Card-payment warehouse loads and fraud analytics on Spark."""
