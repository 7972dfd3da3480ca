"""Reusable DuckDB SQL fragments for the restated SQL beside each job.

The statements restate each job's rules in plain SQL over the input tables,
independently of the DataFrame code, and tests compare the two.
"""

# Strictly parsed feed time text (NULL for anything malformed).
def parse_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN TRY_CAST({col} AS TIMESTAMP) END"
    )


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"
