"""Sources: catalog SQL, JDBC databases, record lists and SQLite files."""
