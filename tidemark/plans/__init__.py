"""Jobs that move data between layers: landing to bronze, bronze to silver, silver to gold."""
