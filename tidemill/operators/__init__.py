"""DataFrame operators: rollups, extracts, versions, audits, slicing and estimates."""
