"""SQL equivalents of the file-level workbook queries. SQL cannot decode workbook contents."""

REPEATED_DELIVERIES = """
SELECT *, doc_id <> first_doc_id AS is_repeat
FROM (
    SELECT doc_id, sha256(content) AS content_sha256,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY delivered_at, doc_id)
               AS first_doc_id,
           count(*) OVER (PARTITION BY content) AS copy_count
    FROM workbooks WHERE content IS NOT NULL
)
"""
