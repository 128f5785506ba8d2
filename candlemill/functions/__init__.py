"""Column expressions shared by the sources and operators. None of them uses a row-at-a-time Python UDF."""
