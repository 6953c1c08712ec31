"""Data quality checks for source errors and changes made silently during loading."""
