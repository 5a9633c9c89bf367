"""Data quality: reports on dropped rows and checks for issues that the drop rules do not catch."""
