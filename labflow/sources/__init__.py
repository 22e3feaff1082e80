"""Reading and writing tables, and loading uploaded CSV lines."""
