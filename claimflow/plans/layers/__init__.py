"""Jobs that move data through the landing, bronze, silver and gold layers."""
