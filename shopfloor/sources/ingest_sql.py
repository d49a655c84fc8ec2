"""Reference SQL for the ingestion queries: what a folder of exported parts reads back as."""

# The staff table as CSV gives it back: empty strings become null.
STAFF_AS_CSV_SQL = """
SELECT emp_id, NULLIF(full_name, '') AS full_name, NULLIF(dept, '') AS dept, NULLIF(title, '') AS title,
       salary, hired_on, manager_id, NULLIF(notes, '') AS notes, updated_at
FROM staff_records
"""
