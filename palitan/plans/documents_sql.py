"""DuckDB SQL for the inventory of landed documents."""

DOCUMENT_INVENTORY = """
SELECT DISTINCT doc_id, run_id, kind, currency_pair, fetched_at,
       CASE WHEN body IS NULL THEN 'failed' WHEN body = '' THEN 'empty'
            ELSE 'fetched' END AS status,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM landed_docs
"""
