"""Reference SQL for the person catalog, written for DuckDB over the raw ``people`` table."""

# The person table as published through the application-wide view: unchanged rows.
PUBLISHED_PEOPLE = "SELECT id, name, age FROM people"
