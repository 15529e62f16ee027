-- uses: message_documents
WITH charts AS (
    SELECT message_id, doc, json_extract(doc, '$.chart.data[*]') AS points,
           CASE WHEN json_type(doc, '$.chart.type') = 'VARCHAR' THEN doc ->> '$.chart.type' END AS chart_type,
           CASE WHEN json_type(doc, '$.chart.data') = 'ARRAY' THEN len(points)::INTEGER END AS point_count,
           [json_extract_string(setting, '$')
            FOR setting IN json_extract(doc, ['$.chart.xAxis', '$.chart.yAxis', '$.chart.nameKey', '$.chart.valueKey'])
                           || json_extract(doc, '$.chart.series[*]')
            IF json_type(setting) = 'VARCHAR'] AS named_keys
    FROM message_documents
    WHERE json_type(doc, '$.chart') = 'OBJECT'
)
SELECT message_id, chart_type, point_count,
       CASE WHEN coalesce(chart_type, '') NOT
            IN ('bar', 'bar-horizontal', 'bar-grouped', 'line', 'line-multi', 'pie', 'card', 'table')
                 THEN 'bad_type'
            WHEN json_type(doc, '$.chart.title') IS DISTINCT FROM 'VARCHAR' THEN 'no_title'
            WHEN point_count IS DISTINCT FROM len([p FOR p IN points IF json_type(p) = 'OBJECT']) OR point_count IS NULL
                THEN 'bad_data'
            WHEN len([p FOR p IN points IF NOT list_has_all(json_keys(p), named_keys)]) > 0 THEN 'missing_key'
            ELSE 'ok' END AS verdict
FROM charts
