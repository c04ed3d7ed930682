"""End-to-end jobs and reports. Each public query function takes (spark, tables_dir) and
returns a lazy DataFrame; `run_*` functions also write their results."""
