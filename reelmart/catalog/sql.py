"""DuckDB reference SQL that the tests use to verify the catalog query results."""

from reelmart.plans.sql import PAIRS, POSITIVES, VISIT_DATE

_ENTRIES = "CASE WHEN try(json_type(body)) = 'ARRAY' THEN body::JSON->'$[*]' END"

DECLARED_TABLES = f"""
datasets AS (
    SELECT file_path, unnest(entries) AS dataset, generate_subscripts(entries, 1) AS dataset_no
    FROM (SELECT file_path, {_ENTRIES} AS entries FROM dataset_files)
), declared AS (
    SELECT *, dataset->>'datasetId' AS dataset_id, entry->>'tableId' AS table_id,
        entry->>'tableSchemaPath' AS schema_path
    FROM (SELECT *, unnest(dataset->'$.tables[*]') AS entry,
        generate_subscripts(dataset->'$.tables[*]', 1) AS table_no FROM datasets)
)"""

CATALOG_TABLES = f"""
WITH {DECLARED_TABLES}
SELECT file_path, dataset_id, dataset->>'datasetRegion' AS dataset_region, table_id, schema_path,
    entry->>'partitionType' AS partition_type, entry->>'partitionField' AS partition_field,
    (entry->>'expirationMs')::BIGINT AS expiration_ms,
    (entry->>'requirePartitionFilter')::BOOLEAN AS require_partition_filter,
    (entry->'clustering')::VARCHAR[] AS clustering,
    count(*) OVER (PARTITION BY dataset_id, table_id) AS declarations
FROM declared
"""

DECLARED_COLUMNS = f"""
WITH {DECLARED_TABLES}, first_declared AS (
    SELECT dataset_id, table_id, schema_path FROM declared
    WHERE dataset_id IS NOT NULL AND table_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, table_id
        ORDER BY file_path, dataset_no, table_no) = 1
), fields AS (
    SELECT file_path AS schema_path, unnest(entries) AS field,
        generate_subscripts(entries, 1)::INT AS column_no
    FROM (SELECT file_path, {_ENTRIES} AS entries FROM schema_files)
), typed AS (
    SELECT schema_path, column_no, field->>'name' AS column_name, field->>'mode' AS mode,
        MAP {{'INTEGER': 'bigint', 'STRING': 'string', 'DATE': 'date', 'FLOAT': 'double',
            'BOOLEAN': 'boolean', 'TIMESTAMP': 'timestamp'}}[field->>'type'] AS kind
    FROM fields WINDOW file AS (PARTITION BY schema_path)
    QUALIFY count(DISTINCT column_name) OVER file = count(*) OVER file
        AND count(kind) OVER file = count(*) OVER file
)
SELECT dataset_id, table_id, column_no, column_name,
    CASE WHEN mode = 'REPEATED' THEN 'array<' || kind || '>' ELSE kind END AS data_type,
    mode IS DISTINCT FROM 'REQUIRED' AS nullable
FROM first_declared JOIN typed USING (schema_path)
"""

PARTITION_CONTENTS = f"""
WITH {PAIRS}
SELECT date_trunc('month', log_date)::DATE AS partition_month, count(*) AS row_count,
    {POSITIVES} AS positives, min(log_date) AS first_day, max(log_date) AS last_day
FROM pairs GROUP BY ALL
"""

PARTITION_EXPIRY = """
SELECT partition_month, partition_month + INTERVAL 1 MONTH + INTERVAL 365 DAY <= today AS expired,
    rows_before, CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
FROM (
    SELECT date_trunc('month', ingest_date)::DATE AS partition_month, count(*) AS rows_before,
        max(max(ingest_date)) OVER () AS today
    FROM staged_logs GROUP BY partition_month
)
"""

PARTITION_RANGE = f"""
SELECT * FROM (
    SELECT log_id, {VISIT_DATE} AS log_date, device, location, os, ingest_date FROM staged_logs
) WHERE log_date BETWEEN '2022-03-15' AND '2022-06-14'
"""

CLUSTER_CONTENTS = f"""
WITH {PAIRS}
SELECT location, os, count(*) AS row_count, {POSITIVES} AS positives,
    min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM pairs GROUP BY ALL
"""

MIGRATED_LOGS = """
SELECT log_id, log_date, device, location, os, NULL::VARCHAR AS ip_address, ingest_date
FROM staged_logs
QUALIFY date_trunc('month', ingest_date) + INTERVAL 1 MONTH + INTERVAL 365 DAY
    > max(ingest_date) OVER ()
"""

GUARDED_EVENT_COUNTS = """
SELECT statement, false AS refused, date_trunc('hour', ts) AS partition_hour, count(*) AS row_count
FROM events, unnest(['range', 'nested', 'range_and_type']) AS answered (statement)
WHERE ts >= '2024-01-10 06:30:00' AND ts < '2024-01-12 18:15:00'
    AND (statement <> 'range_and_type' OR event_type = 'error')
GROUP BY ALL
UNION ALL SELECT unnest(['all', 'type', 'range_or_type', 'union']), true, NULL, NULL
"""
