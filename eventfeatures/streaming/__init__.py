"""Structured Streaming versions of the feature jobs.

Inputs are streams of landed files (Parquet event rows, or raw landed lines)
read in landing order.  Results live in persistent tables that each
micro-batch updates through an idempotent merge, and progress lives in the
query's checkpoint, so a stopped query resumes where it left off without
losing or double counting rows.  No watermark drops late rows: results keyed
by day are revised whenever a late row for that day arrives.
"""
