"""Reading and writing stored tables and landed vendor responses."""
