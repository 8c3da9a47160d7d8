"""DataFrame operators that the warehouse loads compose."""
