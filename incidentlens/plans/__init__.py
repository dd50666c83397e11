"""The reports and jobs, one module per family; each report has a ``*_from_dir`` runner and,
where SQL can state it, a ``*_SQL`` constant with the same result in DuckDB SQL."""
