"""Training-data operators over document and conversation tables.

Every operator takes and returns DataFrames; per-text work runs on Arrow batches inside
tasks. `queries` holds one function of (spark, tables_dir) per operator over whole tables.
Nothing outside this package imports it.
"""
